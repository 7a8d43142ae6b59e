import hashlib
import random
import re

from hitlens.llm.personal_data import document_personal_data, redact


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
}


def plain(text):
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in BASE.items() for m in re.finditer(pattern, text or "") if valid(m[0])]


def found_in(spark, folder, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return {r.doc_id: r for r in document_personal_data(spark, str(folder)).collect()}


def test_sure_finds_equal_plain_regular_expressions(spark, tmp_path):
    rng = random.Random(11)  # all identifiers here are made up for the test
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", ".5.6", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (743) 555-3824", "+12", " ", "é", "😀", "7", "-", ".", "_d@e.f", "+", "4026083977531332"]
    texts = [None, "", "a" * 5000, "7 " * 4000, "1" * 6000, "a@b.c" + ".d" * 4000, "+1" + " " * 3000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(600)]
    found = found_in(spark, tmp_path, texts)
    assert len(found) == len(texts)
    for key, text in enumerate(texts):
        expected = plain(text)
        assert found[key].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), repr(text)
        assert [found[key][f"n_{kind}"] for kind in BASE] == [sum(s.startswith(kind + ":") for s in expected) for kind in BASE]
        assert set(expected) <= set(found[key].spans.split(",")) | {""}


def test_contexts_of_known_identifiers_find_unseen_ones(spark, tmp_path):
    # made up for the test: five numbers in a known form, one that no pattern covers, and ordinary numbers elsewhere
    texts = [f"Please call us on +1 (555) 010-00{i}0 before noon." for i in range(5)] + ["Then call us on 0171/5550177 at once."]
    texts += [f"We sold about {i}000000 pears in the year." for i in range(5)]
    found = found_in(spark, tmp_path, texts)
    assert found[5].spans == "phone:16:28" and found[5].n_phone == 0
    assert all(found[i].spans == "" for i in range(6, 11))
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None, texts[5]])], "doc_id long, text string, digest string")
    clean = {r.doc_id: r.text for r in redact(documents).collect()}
    assert clean[0] == "Please call us on [PHONE] before noon." and clean[5] == clean[12] == "Then call us on [PHONE] at once."
    assert clean[6] == texts[6] and clean[11] is None and redact(documents).columns == documents.columns
    assert redact(documents.limit(0)).collect() == []


def test_contexts_find_identifiers_written_with_spaces(spark, tmp_path):
    # made up for the test
    texts = [f"Please call us on +1 (555) 010-0{i} before noon." for i in range(100, 130)]
    numbers = ["(555) 010-0042", "0171 555 0177", "0171/5550177", "0171 555 0178 a.b@mail.example"]
    texts += [f"Then call us on {number} at once." for number in numbers] + ["Then call us on 0171 555 0177, 12 times.", "We sold 12 000 000 pears."]
    found = found_in(spark, tmp_path, texts)
    assert [found[i].spans for i in range(30, 36)] == ["phone:16:30", "phone:16:29", "phone:16:28", "email:30:46,phone:16:29", "phone:16:30", ""]
    clean = {r.doc_id: r.text for r in redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [clean[i] for i in range(30, 34)] == ["Then call us on [PHONE] at once."] * 3 + ["Then call us on [PHONE] [EMAIL] at once."]
    assert clean[34] == "Then call us on [PHONE] 12 times." and clean[35] == texts[35]


def test_a_value_after_contexts_of_two_kinds(spark):
    # made up for the test: one unseen value follows both a phone context and an address context
    texts = [f"Please call us on +1 (555) 010-0{i} before noon." for i in range(100, 110)] + [f"The server answers at 10.0.0.{i} again." for i in range(10)]
    texts += ["Then call us on 0171/5550177 or whatever answers at 0171/5550177 now."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as _digest", "2 as digest", "3 as _text", "4 as `row`")
    clean = redact(documents)
    assert clean.columns == documents.columns
    assert clean.where("doc_id = 20").first().text in [f"Then call us on {k} or whatever answers at {k} now." for k in ("[IP]", "[PHONE]")]
