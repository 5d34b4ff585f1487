"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent character n-grams (n = 1 to 3) in descending order of frequency. A document is
assigned the language with the smallest *out-of-place* distance: the sum of rank differences over the document's
n-grams, with the maximum penalty for n-grams missing from the language profile.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from playlake.llm.documents import map_texts, sanitize_text, apply_text_udf

UNDETERMINED = "und"

# Bounds the n-gram-by-language rank matrix, which is shipped to every task.
MAX_LANGUAGES = 250

_SPACE, _CODE_POINT_BITS = ord(" "), 21

# N-grams are counted in segments of this many characters to bound array sizes for very long texts.
_PART_LENGTH = 2**20


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram profiles produced by `fit_language_profiles`."""

    languages: list[str]
    grams: np.ndarray
    """The n-grams of all profiles, sorted in ascending order."""
    ranks: np.ndarray
    """Rank of each n-gram in each language, or -1 if absent. The last row is for out-of-vocabulary n-grams."""
    size: int

    def identify(self, text: Column | str, max_ngrams: int = 300) -> Column:
        """Predict the language, returning a struct of `language`, `has_letters` and `score`.

        The score is 1 for identical profiles and 0 for unrelated ones. N-grams are counted over the full text, and
        the `max_ngrams` most frequent are compared. Ties go to the smaller n-gram and to the first language by name.
        The language is `und`, with score 0, if the text is null or has no letters, or if no languages were fitted.
        """

        def classify_texts(texts: pa.Array) -> dict:
            profiles = [_build_profile(text, max_ngrams) for text in texts.to_pylist()]
            languages, scores = zip(*map(self._nearest, profiles))
            return {
                "language": languages,
                "has_letters": [len(ngrams) > 0 for ngrams in profiles],
                "score": scores,
            }

        return apply_text_udf(
            classify_texts, "language string, has_letters boolean, score double", text
        )

    def _nearest(self, profile: np.ndarray) -> tuple[str, float]:
        if not len(profile) or not self.languages:
            return UNDETERMINED, 0.0
        rows = np.searchsorted(self.grams, profile)
        ranks = self.ranks[
            np.where(self.grams.take(rows, mode="clip") == profile, rows, -1)
        ]
        rank_diffs = np.minimum(
            np.abs(ranks - np.arange(len(profile))[:, None]), self.size
        )
        distances = np.where(ranks < 0, self.size, rank_diffs).sum(axis=0)
        return self.languages[distances.argmin()], float(
            1 - distances.min() / (self.size * len(profile))
        )


def fit_language_profiles(
    training_data: DataFrame, size: int = 1000
) -> LanguageProfiles:
    """Fit a profile of the `size` most frequent n-grams per `lang`, counted over the full `text` of each row.

    Rows missing either value are ignored, and duplicates are counted each time they occur. If there are no usable
    rows, the result has no languages.
    """
    examples = training_data.select(
        col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna(subset="lang")
    counts = map_texts(
        examples, _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", row_number().over(frequency_window))
    top_ngrams = (
        ranked.filter(col("rank") <= size).limit(MAX_LANGUAGES * size + 1).toArrow()
    )

    languages, columns = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngrams, rows = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.min_scalar_type(-size))
    ranks[rows, columns] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(list(languages), ngrams, ranks, size)


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    wanted: list[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows whose predicted language is in `wanted` (any by default) and scores at least `min_score`.

    This drops null texts, texts without letters and texts in scripts that no profile covers. If no languages were
    fitted, scripts cannot be distinguished, so every text containing a letter is kept.
    """
    prediction = profiles.identify("text")
    if not profiles.languages:
        return documents.filter(prediction.has_letters)
    return documents.filter(
        prediction.language.isin(wanted or profiles.languages)
        & (prediction.score >= min_score)
    )


def _count_ngrams_by_language(examples: pa.RecordBatch) -> dict:
    languages = examples["lang"].unique()
    texts = (
        examples["text"].filter(pc.equal(examples["lang"], language)).to_pylist()
        for language in languages
    )
    ngrams, counts = zip(*(_count_ngrams(" ".join(group)) for group in texts))
    language_indices = np.repeat(np.arange(len(languages)), list(map(len, ngrams)))
    return {
        "lang": languages.take(language_indices),
        "gram": np.concatenate(ngrams),
        "n": np.concatenate(counts),
    }


def _build_profile(text: str, size: int) -> np.ndarray:
    ngrams, counts = _count_ngrams(text)
    return ngrams[np.lexsort((ngrams, -counts))[:size]]


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams (as packed code points) of the lowercased, space-padded words, and their counts."""
    padded = f" {text.lower()}  "
    segments = (
        padded[start : start + _PART_LENGTH + 2]
        for start in range(0, len(padded) - 2, _PART_LENGTH)
    )
    segment_counts = [
        pc.value_counts(_extract_interior_ngrams(segment)) for segment in segments
    ]
    ngrams, counts = (
        field.to_numpy() for field in pa.concat_arrays(segment_counts).flatten()
    )
    if len(segment_counts) == 1:
        return ngrams, counts
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _extract_interior_ngrams(segment: str) -> np.ndarray:
    """For each character but the first and last, extract its unigram, the bigram it ends and the trigram it centers."""
    characters = np.frombuffer(segment.encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    code_points = np.where(is_letter, characters.view("<u4"), _SPACE).astype(np.int64)
    unigrams = code_points[1:-1]
    is_center_letter = is_letter[1:-1]
    bigrams = code_points[:-2] << _CODE_POINT_BITS | unigrams
    trigrams = bigrams << _CODE_POINT_BITS | code_points[2:]
    return np.concatenate(
        [
            unigrams[is_center_letter],
            bigrams[is_letter[:-2] | is_center_letter],
            trigrams[is_center_letter],
        ]
    )
