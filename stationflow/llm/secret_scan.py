"""Secrets in texts: known credential forms, and strings near sensitive words that do not compress.

The second kind is found by novelty: how many bytes does a candidate add to the compressed size of the text around
it, when the compressor already knows a dictionary of common identifiers?  A name made of known parts adds few bytes.
A random key adds about its own length.
"""

from __future__ import annotations

import builtins
import keyword
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, NOVEL = "assign", "access", "hex", "novel"

_assign = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_access = re.compile(r"AKIA[A-Z0-9]{16,}")
_hex = re.compile(r"[0-9a-f]{24,}")

#: Strings of 16 or more characters that may be keys.  An equals sign can end one, but else separates it from a name.
_candidate = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}", re.ASCII)
#: Words that announce a credential up to 24 characters later, whatever stands between them on the line.
_sensitive = re.compile(
    r"(?:auth|bearer|credential|private|signature|passphrase|pwd|access.?key|client.?key|cookie|session.?id|salt"
    r"|secret|password|passwd|token|api.?key)[^\n]{0,24}\Z", re.IGNORECASE | re.ASCII)
#: Characters before a candidate in which such a word is looked for: 24 and the longest word.
_BEFORE = 24 + len("client key")
#: Characters of text before and after a candidate that the compressor sees first.
SURROUNDING = 400
#: A candidate is reported if it adds at least this many bytes for each of its characters.
LEAST_NOVELTY = 0.8

#: Common identifiers: the names and key words of the Python language.
IDENTIFIERS = tuple([*keyword.kwlist, *keyword.softkwlist, *dir(builtins), *(f"{t.__name__}.{m}" for t in (
    str, bytes, list, dict, set, int) for m in dir(t))])

SPANS = "array<struct<kind:string,start:int,end:int>>"


def novelty(text: str, start: int, end: int, compressor: zstandard.ZstdCompressor) -> float:
    """Compressed bytes that ``text[start:end]`` adds to the text around it, for each of its characters."""
    around = (text[max(0, start - SURROUNDING):start] + "\n" + text[end:end + SURROUNDING] + "\n").encode("utf-8", "replace")
    more = len(compressor.compress(around + text[start:end].encode())) - len(compressor.compress(around))
    return more / (end - start)


def find(text: str, compressor: zstandard.ZstdCompressor) -> list[dict]:
    """Spans of one text by start, then kind; a novel string that overlaps a known form is not listed again."""
    found = [(m.start(), 0, ASSIGN, m.end()) for m in _assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, ACCESS, m.end()) for m in _access.finditer(text)]
    found += [(m.start(), 2, HEX, m.end()) for m in _hex.finditer(text)]
    known: list[list[int]] = []  # stretches of overlapping known forms, in order
    for start, _, _, end in sorted(found):
        if known and start < known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    for m in _candidate.finditer(text):
        start, end = m.span()
        if not _sensitive.search(text, max(0, start - _BEFORE), start):
            continue
        before = bisect_left(known, [end]) - 1
        if (before < 0 or known[before][1] <= start) and novelty(text, start, end, compressor) >= LEAST_NOVELTY:
            found.append((start, 3, NOVEL, end))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, identifiers: tuple[str, ...] = IDENTIFIERS) -> DataFrame:
    """``docs`` with ``secrets``: for each row the kind, start and end (exclusive) of every secret in the whole ``text``.

    Positions count code points.  A null or empty text has none.  An existing column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    position = docs.columns.index("text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = zstandard.ZstdCompressionDict("\n".join(identifiers).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False, write_dict_id=False)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [find(x.as_py() or "", compressor) for x in batch.column(position)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "secrets"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scan, f"{schema}, secrets {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[KIND]``; overlapping secrets are replaced as one."""
    rest = F.aggregate(
        "secrets", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
            F.concat(done["text"], F.when(s["start"] >= done["at"], F.concat(
                F.substring("text", done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))
                .otherwise(F.lit(""))).alias("text"), s["end"].alias("at"))),
        lambda done: F.concat(done["text"], F.substring("text", done["at"] + 1, F.length("text"))))
    return docs.withColumn("text", F.when(F.size("secrets") > 0, rest).otherwise(F.col("text")))
