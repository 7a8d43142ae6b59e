"""Path words, FTP phrase matching and ontology extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators for endpoint paths: anything but a-z and 0-9 after lower-casing.
PATH_WORD_SEPARATOR = "[^a-z0-9]+"
# Word separators for FTP file names: anything but letters and digits.
FILE_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
# The ontology named by an OLS entity path.
ONTOLOGY_PATH_PATTERN = r"/ols4/ontologies/([^/?]+)"
ONTOLOGY_RESOURCE = "OLS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_words(path) -> Column:
    """Lower-cased maximal runs of ``a-z0-9`` of a path (``%2F`` gives ``2f``)."""
    parts = F.split(F.lower(F.coalesce(_col(path), F.lit(""))), PATH_WORD_SEPARATOR)
    return F.filter(parts, lambda w: w != "")


def term_words(term: str) -> list[str]:
    """A search term cut into words the same way as a path."""
    import re

    return [w for w in re.split(PATH_WORD_SEPARATOR, term.lower()) if w]


def phrase_text(text) -> Column:
    """Words of a file name or FTP pattern joined as `` w1 w2 ...``.

    A pattern matches a file name when the file's phrase text contains the
    pattern's phrase text: the leading space anchors the first word, inner
    words are whole, and the last pattern word may be a prefix.
    """
    parts = F.split(F.lower(_col(text)), FILE_WORD_SEPARATOR)
    words = F.filter(parts, lambda w: w != "")
    return F.concat(F.lit(" "), F.array_join(words, " "))


def ontology_id(resource, endpoint, resource_name: str = ONTOLOGY_RESOURCE,
                pattern: str = ONTOLOGY_PATH_PATTERN) -> Column:
    """Capture of ``pattern`` in the endpoint for ``resource_name`` rows, else ``''``."""
    return F.when(_col(resource) == F.lit(resource_name),
                  F.regexp_extract(F.coalesce(_col(endpoint), F.lit("")), pattern, 1)
                  ).otherwise(F.lit(""))
