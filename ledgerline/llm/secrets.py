"""Finds credentials in texts: by their known forms, and by how little a compressor makes of them.

Strings near a word such as "password" are candidates. Each is compressed together with the text
around it, by Zstandard primed with identifiers that the corpus uses. Names, paths and words are
mostly known by then and cost few bytes more; a random string costs about as many as it has characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms by kind, in the order in which spans with the same start are listed.
FORMS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
NOVEL = "novel"
_ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
_SENSITIVE = re.compile(r"(?<![A-Z])(?:pass(?:word|wd|phrase|code)?|pwd|secrets?|tokens?|(?:api|access|private|secret)?[ _-]?keys?|"
                        r"auth(?:orization)?|credentials?|bearer|login)(?![A-Z])", re.I | re.A)
_SENSITIVE_PARTS = ("pass", "pwd", "secret", "token", "key", "auth", "credential", "bearer", "login")
_CANDIDATE = r"[A-Za-z0-9+/_.~!@#$%^&*=-]"
_CANDIDATE_START = re.compile(f"(?<!{_CANDIDATE}){_CANDIDATE}{{12}}")
_CANDIDATE_WHOLE = re.compile(f"{_CANDIDATE}+")
_IDENTIFIER = re.compile(r"[A-Za-z]+(?:[_.:/-]+[A-Za-z]+)+|[a-z]+(?:[A-Z][a-z]+)+")
_IDENTIFIER_PART = re.compile("[A-Z]?[a-z]{3,}|[A-Z]{4,}")


def identifier_dictionary(documents: DataFrame, text: str = "text", size: int = 32_768) -> bytes:
    """The most frequent parts of identifiers in all texts, up to ``size`` bytes, the commonest last.

    Identifiers are names of several parts, such as ``user_name``, ``userName`` or ``www.example.com``. Parts found
    in one text only are left out: they may belong to a secret. The size bounds what is sent to the executors.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for value in batch.column(0).to_pylist():
                seen.update({part for name in _IDENTIFIER.findall(value or "") for part in _IDENTIFIER_PART.findall(name)})
            yield pa.record_batch({"part": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    parts = documents.select(F.col(text)).mapInArrow(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    # A part takes four bytes at least, and one more to set it apart.
    common = parts.filter("n > 1").orderBy(F.desc("n"), "part").limit(size // 5).collect()
    return " ".join(row["part"] for row in reversed(common)).encode()[-size:]


class NoveltyMeter:
    """Bytes that a string adds to its compressed surroundings, for each of its characters."""

    def __init__(self, dictionary: bytes, reach: int = 200):
        self.reach = reach
        known = None
        if len(dictionary) >= 8:
            known = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
        self.compressor = zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False)

    def __call__(self, text: str, start: int, end: int) -> float:
        candidate = text[start:end]
        # Other copies of the string itself don't make it less of a secret.
        before = text[max(0, start - self.reach):start].replace(candidate, "")
        after = text[end:end + self.reach].replace(candidate, "")
        size = lambda value: len(self.compressor.compress(value.encode()))
        return (size(before + candidate + after) - size(before + after)) / len(candidate)


def known_forms(text: str) -> list[tuple[int, str, int]]:
    """Spans (start, kind, end) of the known forms; a match that is too short still covers its characters."""
    low = text.lower()
    spans = []
    if any(word in low for word in _ASSIGNED):
        spans += [(m.start(), "assign", m.end()) for m in FORMS["assign"].finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), "access", m.end()) for m in FORMS["access"].finditer(text) if len(m[0]) >= 20]
    return spans + [(m.start(), "hex", m.end()) for m in FORMS["hex"].finditer(text)]


def candidates(text: str, within: int = 60) -> Iterator[tuple[int, int]]:
    """Strings of 12 characters or more that begin up to ``within`` characters after a sensitive word.

    They mix letters with digits; dates and plain numbers don't count.
    """
    low, seen = text.lower(), -1
    if not any(part in low for part in _SENSITIVE_PARTS):
        return
    for word in _SENSITIVE.finditer(text):
        at = max(word.end(), seen)
        while found := _CANDIDATE_START.search(text, at, word.end() + within + 12):
            at = seen = _CANDIDATE_WHOLE.match(text, found.start()).end()
            string = text[found.start():at].rstrip(".!=")
            if sum(c.isalpha() for c in string) >= 3 and sum(c.isdigit() for c in string) >= 2 and len(string) >= 12:
                yield found.start(), found.start() + len(string)


def secret_spans(text: Column | str, dictionary: bytes, novelty: float = 0.95) -> Column:
    """Where each whole text holds credentials: an array of ``kind``, ``start`` and ``end``, by start, then kind.

    Positions are code points, the end exclusive. Kinds are those of ``FORMS`` and then ``novel``: strings near a
    sensitive word that cost at least ``novelty`` compressed bytes a character and don't overlap a known form.
    ``dictionary`` comes from :func:`identifier_dictionary` and may be empty. A NULL or empty text has no spans.
    """
    order = {kind: n for n, kind in enumerate([*FORMS, NOVEL])}
    meters: list[NoveltyMeter] = []
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def spans(value: str) -> list[dict]:
        found = known_forms(value)
        new = [(start, NOVEL, end) for start, end in candidates(value)
               if all(end <= a or b <= start for a, _, b in found) and meters[0](value, start, end) >= novelty]
        return [{"kind": kind, "start": start, "end": end}
                for start, kind, end in sorted(found + new, key=lambda s: (s[0], order[s[1]]))]

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def scan(texts: pa.Array) -> pa.Array:
        if not meters:
            meters.append(NoveltyMeter(dictionary))
        return pa.array([spans(value.as_py() or "") for value in texts], pa.list_(span))

    return scan(text)
