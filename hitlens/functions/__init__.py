"""Column expressions used across the library; all run inside the JVM."""

from hitlens.functions.fingerprint import event_id, fingerprint_columns
from hitlens.functions.params import (
    canonical_params,
    json_param,
    params_json,
    string_param_entries,
    typed_params,
)
from hitlens.functions.paths import ontology_id, path_words, phrase_text, term_words
from hitlens.functions.timestamps import (
    date_parts,
    days_before,
    midnight,
    parse_timestamp,
    staging_folder,
    to_millis,
    utc_date,
)
from hitlens.functions.urls import decode_component, endpoint_base, query_params, query_string

__all__ = [
    "canonical_params", "date_parts", "days_before", "decode_component", "endpoint_base",
    "event_id", "fingerprint_columns", "json_param", "midnight", "ontology_id", "params_json",
    "parse_timestamp", "path_words", "phrase_text", "query_params", "query_string",
    "staging_folder", "string_param_entries", "term_words", "to_millis", "typed_params",
    "utc_date",
]
