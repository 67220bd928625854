"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the value and the key. Equal values therefore stay linkable across
documents and runs, distinct values never collide, and there is no mapping table to shuffle or
secure. Anyone with the key can reverse the mapping: this is pseudonymization, not anonymization.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, make_valid_utf8, when

from ledgerflow.llm.feistel import Permutation
from ledgerflow.llm.pii_formats import FORMATS
from ledgerflow.llm.runtime import prepare_workers

MIN_KEY_BYTES = 16

# Every PII value has a trigger character within _MAX_LOOKBEHIND characters of its start. Texts
# without one are never sent from the JVM to Python.
_TRIGGER_CHAR = re.compile("[0-9@]")
_MAX_LOOKBEHIND = 130

_WORD_START = re.compile(r"(?<!\w)[\w(+]")
_ANY_FORMAT = "|".join(f"(?P<{kind}>{fmt.pattern})" for kind, fmt in FORMATS.items())
_CANDIDATE = re.compile(f"(?:{_ANY_FORMAT})(?![0-9])")

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()})
_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})
_RESULT_DDL = "text string, spans array<struct<kind: string, start: long, stop: long>>"


def pseudonymize(
    documents: DataFrame, key: bytes, spans: str | None = None
) -> DataFrame:
    """Replace every valid match of ``FORMATS`` in the ``text`` column with its pseudonym.

    ``spans`` names a column to add or overwrite with each pseudonym's ``kind`` and its code point
    offsets in the new text, from ``start`` to ``stop`` (exclusive). Numbers that fail a checksum or
    range check are left unchanged. If matches overlap, the leftmost is used.

    Null and empty texts are returned as is, with no spans, and long texts are scanned in full. Each
    input row yields one output row, including duplicates, and other columns pass through unchanged.
    """
    return _rewrite_documents(documents, Permutation(key), spans)


def reidentify(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize`. Only the zero-padding of days and months may differ."""
    return _rewrite_documents(documents, Permutation(key, step=-1), None)


def rewrite_text(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII permuted, and a ``(kind, start, stop)`` span per replacement."""
    parts = []
    spans = []
    last_end = 0
    output_len = 0
    position = 0
    while match := _next_candidate(text, position):
        pseudonym = FORMATS[match.lastgroup].pseudonym(match[0], permutation)
        if pseudonym is None:
            position = match.start() + 1
            continue
        parts += text[last_end : match.start()], pseudonym
        start = output_len + match.start() - last_end
        output_len = start + len(pseudonym)
        spans.append((match.lastgroup, start, output_len))
        position = last_end = match.end()
    return "".join([*parts, text[last_end:]]), spans


def _next_candidate(text: str, position: int) -> re.Match | None:
    """Return the first match at or after ``position``.

    Only word starts within the lookbehind window of a trigger character are tried.
    """
    for trigger in _TRIGGER_CHAR.finditer(text, position):
        window_start = max(position, trigger.start() - _MAX_LOOKBEHIND)
        for word_start in _WORD_START.finditer(text, window_start, trigger.end()):
            if match := _CANDIDATE.match(text, word_start.start()):
                return match
        position = trigger.end()
    return None


def _rewrite_documents(
    documents: DataFrame, permutation: Permutation, spans: str | None
) -> DataFrame:
    if len(permutation.key) < MIN_KEY_BYTES:
        raise ValueError(f"the key must have at least {MIN_KEY_BYTES} bytes")
    prepare_workers(documents.sparkSession)

    @arrow_udf(_RESULT_DDL)
    def rewrite_udf(texts: pa.Array) -> pa.Array:
        results = (rewrite_text(text or "", permutation) for text in texts.to_pylist())
        return pa.array(
            [(text, pii_spans) if pii_spans else None for text, pii_spans in results],
            _RESULT_TYPE,
        )

    result = rewrite_udf(
        when(col("text").rlike(_TRIGGER_CHAR.pattern), make_valid_utf8("text"))
    )
    columns: dict[str, Column] = {"text": coalesce(result["text"], "text")}
    if spans:
        columns[spans] = coalesce(result["spans"], array())
    return documents.withColumns(columns)
