"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a thin job of
``(spark, root)`` that applies it to a whole table under ``root``:

* ``token_counts``      greedy longest-match word-piece counts
* ``jaccard_join``      groups of documents with similar word shingles
* ``sharding``          reproducible global shuffle into equal shards
* ``personal_data``     personal identifiers, by pattern and by learned context
* ``byte_pairs``        byte-pair encoding and decoding
* ``web_archives``      WARC archives with de-duplicated payloads
* ``language_id``       nearest-centroid language identification
* ``decontamination``   benchmark passages that leaked into documents
* ``repeated_text``     long byte strings that occur more than once
* ``quality_rules``     length, symbol, stop-word and repetition rules
* ``middle_filling``    texts with their middle moved to the end, for infilling
* ``conversations``     cheapest repair of conversations with faulty turns
* ``toxicity``          toxicity scores from few confirmed examples

``texts`` and ``keyfilter`` are shared helpers.
"""
