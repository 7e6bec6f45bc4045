"""Request payloads: parse the parameter text and judge its values.

A payload is a JSON object or a Python-literal dict (single or double quotes,
``True``/``False``/``None``).  It is normalised to JSON with built-in string
functions and parsed to a VARIANT, so every step stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token of a payload: a double-quoted string, a single-quoted string, a
# word, or any other single character (including white space).
PAYLOAD_TOKEN = r"""(?s)"(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'|\w+|."""

# Python literal words and their JSON spelling.
PYTHON_WORDS = {"True": "true", "False": "false", "None": "null"}


def _json_token(tok: Column) -> Column:
    """Rewrite one token from Python-literal to JSON spelling."""
    inner = F.substring(tok, F.lit(2), F.length(tok) - 2)
    # 'it\'s "x"'  ->  "it's \"x\""
    # Bare double quotes get a backslash; escaped characters pass in pairs.
    requoted = F.regexp_replace(inner, r'\G((?:[^\\"]|\\.)*+)"', r'$1\\"')
    requoted = F.regexp_replace(requoted, r"\G((?:[^\\]|\\[^'])*+)\\'", "$1'")
    single_quoted = F.concat(F.lit('"'), requoted, F.lit('"'))
    out = F.when(tok.startswith("'"), single_quoted)
    for word, json_word in PYTHON_WORDS.items():
        out = out.when(tok == word, F.lit(json_word))
    return out.otherwise(tok)


def payload_json(text: Column) -> Column:
    """The payload text respelled as JSON (quoted text is left alone)."""
    tokens = F.regexp_extract_all(text, F.lit(PAYLOAD_TOKEN), 0)
    return F.array_join(F.transform(tokens, _json_token), "")


def parse_payload(text: Column) -> Column:
    """VARIANT object of a payload, or NULL when it is not a dict."""
    whole = payload_json(text)
    parsed = F.try_parse_json(whole)
    # The parser stops after the first value; inside brackets and inside braces
    # the text is only valid if nothing follows it.
    alone = (F.try_parse_json(F.concat(F.lit("["), whole, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"a":'), whole, F.lit("}"))).isNotNull())
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT") & alone, parsed)


def payload_texts(text: Column) -> Column:
    """The top-level keys of a payload with their values as compact JSON, texts without quotes, in the order given."""
    return F.map_entries(F.from_json(payload_json(text), "map<string,string>"))


def param(payload: Column, key: str) -> Column:
    """The value of a top-level key as a VARIANT (SQL NULL when absent)."""
    return F.try_variant_get(payload, f"$['{key}']", "variant")


def value_json(value: Column) -> Column:
    """A VARIANT value written as compact JSON."""
    return F.to_json(value)


def truthy(value: Column) -> Column:
    """Whether the worker treats a parameter value as true.

    False for an absent key, null, false, any numeric zero, the empty string
    and empty lists or dicts; everything else is true, including the texts
    ``'0'`` and ``'false'``.
    """
    j = F.coalesce(F.to_json(value), F.lit("null"))
    numeric_zero = F.coalesce(F.try_variant_get(value, "$", "double") == 0, F.lit(False)) & ~is_text(value)
    return ~(j.isin("null", "false", '""', "[]", "{}") | numeric_zero)


def is_text(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def value_text(value: Column) -> Column:
    """The text of a value: a string's content, else its JSON spelling."""
    return F.when(is_text(value), F.try_variant_get(value, "$", "string")).otherwise(F.to_json(value))
