"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIMENSIONS = 4096  # buckets for hashed byte trigrams
UNKNOWN = "und"
# ASCII white space becomes a blank; other ASCII signs and digits are removed
BLANK = bytes(32 if chr(i).isspace() and i < 128 else i for i in range(256))
SIGNS = bytes(i for i in range(128) if not chr(i).isalpha() and not chr(i).isspace())


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def ngram_counts(text: str | None) -> np.ndarray:
    """Counts of the text's hashed byte trigrams, letters and word ends only."""
    cleaned = b" " + (text or "").lower().encode("utf-8", "surrogatepass").translate(BLANK, SIGNS) + b" "
    codes = np.frombuffer(cleaned, np.uint8).astype(np.uint32)
    codes = (codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.bincount(codes, minlength=DIMENSIONS).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: float  # cosine below which a text is in none of the languages

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is too far from all."""
        if not self.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0, True
        near = self.centroids @ _unit(np.log1p(ngram_counts(text)) * self.idf)
        best = int(near.argmax())
        score = float(min(1.0, max(0.0, near[best])))
        return self.languages[best], score, score < self.least


def _cluster(vectors: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Spherical k-means; the first centres are spread evenly over the sample."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors))).astype(int)]
    for _ in range(passes):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else centres[i]
                                  for i in range(len(centres))]))
    return centres


def fit(documents: DataFrame, per_language: int = 300, centroids: int = 4, slack: float = 0.5) -> LanguageModel:
    """Learn centroids from at most ``per_language`` labelled documents of each language.

    The sample is the documents with the lowest hashed ids, so it is the same on every run.
    A text is rejected below ``slack`` times the lowest cosine of the best-fitting 99% of the sample.
    Documents without a label, id or letter teach nothing.
    """
    lowest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (documents.where("lang is not null and doc_id is not null").select("lang", "doc_id")
              .withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= per_language))
    sample = documents.select("doc_id", "lang", "text").join(
        F.broadcast(chosen.select("doc_id").distinct()), "doc_id").where("lang is not null and text is not null")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows = rows[[has_letter(t) for t in rows["text"]]]
            yield pd.DataFrame({"lang": rows["lang"], "doc_id": rows["doc_id"],
                                "counts": [ngram_counts(t).astype("<f4").tobytes() for t in rows["text"]]})

    rows = sample.mapInPandas(count, "lang string, doc_id long, counts binary").toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(DIMENSIONS, np.float32), 0.0)
    rows = rows.sort_values(["lang", "doc_id", "counts"])
    counts = np.stack([np.frombuffer(x, "<f4") for x in rows["counts"]])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _unit(np.log1p(counts) * idf)
    names, centres = [], []
    for lang in rows["lang"].unique():
        own = _cluster(vectors[(rows["lang"] == lang).to_numpy()], centroids)
        names += [lang] * len(own)
        centres.append(own)
    centres = np.concatenate(centres).astype(np.float32)
    least = slack * float(np.quantile((vectors @ centres.T).max(axis=1), 0.01))
    return LanguageModel(names, centres, idf, least)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The input with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A NULL text or one without a letter gets ``und`` and is rejected. A text too far from every
    centroid is rejected too and still names the nearest language. Only the text is looked at.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    own = [c for c in documents.columns if c not in ("lang_pred", "score", "rejected")]
    return documents.select(*own, predict("text").alias("_found")).select(*own, "_found.*")


def held_out() -> Column:
    """A fifth of the documents, told by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that aren't held out."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(documents.where(~held_out()))
    return identify(documents.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
