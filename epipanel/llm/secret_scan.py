"""Find credentials in text by pattern and by how little a compressor can foresee them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# a run below the least length can't hold a longer one, so the length stands in the pattern
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# words after which a credential may follow, and the string that follows after blanks, line breaks and a few signs;
# the string is only looked at, as it may hold the word that another credential follows
SENSITIVE = re.compile(
    r"""(?:auth|bearer|credential|private|passphrase|passwd|password|secret|token|key|pwd)\w{0,12}(?=\W)\s*"""
    r"""(?:[^\w\s]\s*){0,4}(?=([A-Za-z0-9+/_=.~-]{12,}))""", re.I | re.A)
# parts of a private key's block, which is read line by line; line breaks may be escaped
KEY_HEADER = re.compile(r"-----BEGIN\x20[A-Z0-9\x20]{0,40}PRIVATE\x20KEY(?:\x20BLOCK)?-----")
BREAKS = re.compile(r"(?:\s|\\[nr])*")
FIELD = re.compile(r"[A-Za-z-]+:\x20[^\n\\]*")
KEY_LINE = re.compile(r"[A-Za-z0-9+/=]+")
LEAST_KEY = 12  # characters of a key's line; only the last may be shorter
IDENTIFIERS = (
    b"password passwd secret token api_key apikey access_key private_key client_secret authorization bearer "
    b"credential username user_name account config settings default example localhost database connection "
    b"string value return import function class public static void const self none true false null "
    b"https://www.example.com/path/index.html application/json content-type get_value set_value max_length")
# ordinary text, so that the compressor knows how common each letter is
PROSE = (
    "the people of the town were waiting for an answer and there was nothing else that could be done about it before "
    "the next morning. information on the organisation and administration of the international conference is available "
    "from the government department. die verwaltung der stadt hat eine neue verordnung und die bedeutung der entwicklung "
    "beschrieben. la administración de la organización y la información sobre el desarrollo de la situación en el país "
    "son responsables. les conditions de cette situation ont été présentées dans le développement de l'organisation "
    "avec une communication. ")
CONTEXT = 400  # characters on each side that a candidate is weighed against
# capitals of names such as MAX_SIZE and getValue, and the signs that join words
CAPITALS = re.compile(r"(?<![A-Za-z])[A-Z]{2,}(?![A-Za-z])|(?<![A-Z])[A-Z](?=[a-z]{2})")
JOINTS = str.maketrans("_.-", "   ")
PIECE = 200  # characters of a long string that are measured at a time
NOVEL_BYTES = 0.7  # marginal compressed bytes for each character from which a string counts as random


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=words, write_checksum=False, write_content_size=False)


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes for each character that ``text[start:end]`` adds to its surroundings.

    Of a long string, the piece that adds most counts. Names in capitals or of joined words
    are measured as the words they hold. Other copies of the string are taken out of the surroundings: a credential is no less
    random for being named twice.
    """
    own = text[start:end]
    core, size = own.strip("+/_=.~-"), len(own)
    # a copy that the edge cuts lies in the outermost characters, which are left out
    before, after = max(0, start - CONTEXT - size), end + CONTEXT + size
    around = (PROSE + text[before:start].replace(core, "")[size if before else 0:]
              + text[end:after].replace(core, "")[:None if after >= len(text) else -size])
    around = around.encode("utf-8", "surrogatepass")
    own = CAPITALS.sub(lambda m: m[0].lower(), own).translate(JOINTS).encode("utf-8", "surrogatepass")
    compressed = _compressor().compress
    known = len(compressed(around))
    pieces = [own[i:i + PIECE] for i in range(0, len(own), PIECE)]
    if len(pieces) > 1:
        pieces[-1] = own[-PIECE:]
    return max((len(compressed(around + x)) - known) / max(1, len(x)) for x in pieces or [b""])


def key_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the encoded lines of every private key, after its header and fields such as ``Proc-Type``."""
    for header in KEY_HEADER.finditer(text):
        start, end = None, header.end()
        while True:
            at = BREAKS.match(text, end).end()
            if start is None and (field := FIELD.match(text, at)):
                end = field.end()
                continue
            line = KEY_LINE.match(text, at)
            whole = line and line.end() - at >= LEAST_KEY
            last = line and start is not None and text.startswith("-----END", BREAKS.match(text, line.end()).end())
            if not whole and not last:
                break
            start, end = at if start is None else start, line.end()
        if start is not None:
            yield start, end


def secret_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, kind) of every finding, by start, then kind in the order of ``KINDS``."""
    text = text or ""
    spans = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    reached = 0
    for start, end in sorted((*key_spans(text), *(m.span(1) for m in SENSITIVE.finditer(text))), key=lambda s: s[0]):
        if start >= reached and novelty(text, start, end) >= NOVEL_BYTES:
            spans.append((start, end, 3))
            reached = end
    return sorted(spans, key=lambda s: (s[0], s[2]))


def scanned(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every document.

    Patterns find assignments, access keys and hex keys. Other strings that follow a
    sensitive word are reported as ``novel`` if a compressor primed with common identifiers
    and the surrounding text can't shorten them. NULL and empty texts have no spans.
    """
    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[(KINDS[k], a, b) for a, b, k in secret_spans(x)] for x in texts])

    return documents.select("doc_id", find("text").alias("spans"))


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Findings of every document: counts by kind, the spans and a digest of the pattern spans."""
    found = scanned(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "novel")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
