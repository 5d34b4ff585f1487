"""Line-level quality filtering: remove non-prose lines, then reject documents that had too much text removed."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from playlake.llm.arrays import to_list_array, lengths_to_offsets, segment_sums
from playlake.llm.documents import apply_text_udf
from playlake.llm.text_statistics import Lines, split_lines
from playlake.llm.words import split_words

# Sentence-ending punctuation in Latin, Arabic, Devanagari and East Asian scripts.
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""

# Characters that are infrequent in prose, and separators between menu entries.
NOISE_CHARS = b"#*$%&<>!?=~^"
MENU_SEPARATOR = r"\||\s[>/»›·•]\s"

# Lines that consist only of a site navigation link.
MENU_ENTRY = (
    r"^\W*(home|menu|search|log ?in|log ?out|sign (in|up|out)|next( page)?|previous( page)?|read more|back to top"
    r"|skip to (main )?content|share( this)?|about us|contact( us)?)\W*$"
)

# Phrases typical of website boilerplate, such as legal and cookie notices.
BOILERPLATE = (
    r"all rights reserved|privacy policy|cookie policy|uses? cookies|terms of (use|service)|terms and conditions"
    r"|enable javascript|subscribe to our|follow us on|click here|lorem ipsum"
)

_VERDICT_SCHEMA = (
    "text string, n_punctuation_lines bigint, n_navigation_lines bigint, n_boilerplate_lines bigint,"
    " lost_share double, accepted boolean"
)


@dataclass(frozen=True)
class LineRules:
    """Line-level quality rules and their thresholds. A line fails the rule for:

    * *punctuation* if it has no sentence-ending punctuation, or its count of `NOISE_CHARS` exceeds both
      `noise_per_word` per word and two in total;
    * *navigation* if it matches `MENU_ENTRY`, or has at least two menu separators and at least one per
      `words_per_entry` words;
    * *boilerplate* if it duplicates an earlier line, or matches `BOILERPLATE` and has at most `notice_words` words.
    """

    noise_per_word: float = 0.5
    words_per_entry: int = 5
    notice_words: int = 30
    max_lost_share: float = 0.5

    def clean(self, text: Column | str) -> Column:
        """Return a struct of the `text` with failing lines removed, per-rule failure counts and the filter result.

        `lost_share` is the fraction of characters removed, counting only lines that contain a word. A text is
        `accepted` if that fraction is at most `max_lost_share` (inclusive) and at least one word remains. Blank lines
        are preserved. A null text is treated as empty: nothing is removed and it is rejected. Rows are evaluated
        independently, and texts are never truncated.
        """
        return apply_text_udf(self._cleaned, _VERDICT_SCHEMA, text)

    def _failures(self, lines: Lines) -> dict[str, np.ndarray]:
        def matches(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(
                lines.texts, pattern, ignore_case=True
            ).to_numpy(zero_copy_only=False)

        words = split_words(lines.texts)
        word_counts = words.counts()
        separator_counts = pc.count_substring_regex(
            lines.texts, MENU_SEPARATOR
        ).to_numpy()
        is_noisy = words.count_bytes(NOISE_CHARS) > np.maximum(
            2, self.noise_per_word * word_counts
        )
        return {
            "punctuation": lines.has_word & (~matches(SENTENCE_END) | is_noisy),
            "navigation": matches(MENU_ENTRY)
            | (separator_counts >= np.maximum(2, word_counts / self.words_per_entry)),
            "boilerplate": lines.is_repeat
            | (matches(BOILERPLATE) & (word_counts <= self.notice_words)),
        }

    def _cleaned(self, texts: pa.Array) -> dict:
        lines = split_lines(texts)
        failures = self._failures(lines)
        is_removed = np.logical_or.reduce(list(failures.values()))
        line_chars = pc.utf8_length(lines.texts).to_numpy() * lines.has_word
        total_chars = segment_sums(line_chars, lines.bounds)
        removed_chars = segment_sums(line_chars * is_removed, lines.bounds)
        return {
            "text": pc.binary_join(
                to_list_array(
                    lines.texts.filter(~is_removed),
                    lengths_to_offsets(~is_removed)[lines.bounds],
                ),
                "\n",
            ),
            **{
                f"n_{rule}_lines": segment_sums(failed, lines.bounds)
                for rule, failed in failures.items()
            },
            "lost_share": removed_chars / np.maximum(total_chars, 1),
            "accepted": (removed_chars < total_chars)
            & (removed_chars <= self.max_lost_share * total_chars),
        }
