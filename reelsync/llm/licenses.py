"""License notice detection using dictionary compression.

A block of text that contains a template compresses better when zstandard uses that template as a raw dictionary, saving
roughly the template's own compressed size. This ranks all templates cheaply, but can't distinguish "version 2" from
"version 3", so the top candidates are then aligned with the block word by word and classified by their differences.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from reelsync.llm.batches import readable, with_arrow_udf_columns
from reelsync.llm.license_texts import (
    LICENSE_CUE_PATTERN,
    NEGATION_PATTERN,
    LICENSE_NAME_PATTERN,
    NON_NAME_WORD_PATTERN,
    RESTRICTION_PATTERN,
    SPELLING_VARIANTS,
    TEMPLATES,
    LicenseTemplate,
)

MIN_SIMILARITY = 0.9
# Minimum compression gain, relative to the template's gain on its own text, required to align it with a block.
MIN_GAIN = 0.3
COMPRESSION_LEVEL = 6
# Maximum distance from a notice at which an additional restriction still applies to it.
RESTRICTION_WINDOW_CHARS = 160
MAX_NAME_WORDS = 10

MODIFIED = "modified"
UNKNOWN = "unknown"

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|\b[vV](?=\d)|[^\W_]+")
_SPDX_TAG_PATTERN = re.compile(
    r"SPDX-License-Identifier:[ \t(]*([\w.+-]+(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+[\w.+-]+)*)",
    re.I,
)
_SPDX_TERM_PATTERN = re.compile(
    r"(?!(?:AND|OR)\b)\b([\w.-]*\w)\+?(?:[ \t]+WITH[ \t]+([\w.-]*\w))?", re.I
)
_LICENSE_MATCHES_SCHEMA = """licenses array<struct<
    license string, start long, end long, gain double, rank long, similarity double,
    differences array<struct<expected string, found string>>, closest string
>>"""


class LicenseMatch(NamedTuple):
    license: str
    start: int
    end: int
    gain: float | None
    rank: int | None
    similarity: float
    differences: list[tuple[str, str]]
    closest: str | None


class Alignment(NamedTuple):
    """A template's word span in a block, with all wording `differences` and the significant subset, `changes`."""

    first: int
    stop: int
    matched: int
    similarity: float
    differences: list[tuple[str, str]]
    changes: list[tuple[str, str]]


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = LICENSE_CUE_PATTERN,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add `licenses`: one `LicenseMatch` per notice and per SPDX-tagged license in the full `text`, in text order.

    `closest` is the license of the best template, and `differences` lists the (expected, found) wording. `license`
    equals `closest` only if differences are limited to case, punctuation, layout, spelling, optional words or the
    copyright holder's name. It is `unknown` if the license name or version differs, and `modified` for any other
    change, a negation in the same sentence, or an additional restriction next to the notice.

    Offsets are zero-based code points with an exclusive end. `gain` is the template's compression gain and `rank` its
    one-based rank by gain; both are null for SPDX tags. `similarity` is matched / (matched + changed) words. Overlapping
    templates are resolved by most matched words, then highest similarity, then best rank, then template order.

    Null or empty text has no matches. Rows are processed independently, so duplicates are preserved and empty input
    returns no rows. Other columns pass through, including nulls, but an existing `licenses` column is replaced.
    """
    if unreachable := [
        name for name, text, _ in templates if not re.search(cues, text, re.IGNORECASE)
    ]:
        raise ValueError(
            f"No cue would lead to the templates of {', '.join(unreachable)}."
        )

    def scan_batch(texts: pa.Array) -> dict:
        scanner = LicenseScanner(templates, cues, min_similarity)
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, cues, ignore_case=True)
        ):
            matches[row] = scanner.scan(texts[row].as_py())
        span_fields = {"license": pa.string(), "start": pa.int64(), "end": pa.int64()}
        score_fields = {
            "gain": pa.float64(),
            "rank": pa.int64(),
            "similarity": pa.float64(),
        }
        differences_type = pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        )
        match_type = pa.struct(
            span_fields
            | score_fields
            | {"differences": differences_type, "closest": pa.string()}
        )
        return {"licenses": pa.array(matches, pa.list_(match_type))}

    return with_arrow_udf_columns(docs, scan_batch, _LICENSE_MATCHES_SCHEMA, readable())


class CompiledTemplate:
    """A tokenized license template and a compressor that uses its words as a dictionary."""

    def __init__(
        self, template: LicenseTemplate, plain_compressor: zstandard.ZstdCompressor
    ):
        self.template = template
        self.words = list(map(_normalize_word, _WORD_PATTERN.findall(template.text)))
        self._optional, self._in_names = (
            _find_bracketed_words(template.text, *brackets) for brackets in ("[]", "<>")
        )
        content = _join_and_pad(self.words)
        self._compressor = _compressor(
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        )
        self._own_saving = max(
            len(plain_compressor.compress(content))
            - len(self._compressor.compress(content)),
            1,
        )

    def gain(self, block: bytes, plain_size: int) -> float:
        """Return the bytes this dictionary saves on a block, relative to the bytes it saves on the template itself."""
        return (plain_size - len(self._compressor.compress(block))) / self._own_saving

    def align(self, block: list[str]) -> Alignment | None:
        """Align the template around the longest matching word run, trimming end runs that skip more than they match."""
        anchor = SequenceMatcher(
            None, block, self.words, autojunk=False
        ).find_longest_match()
        margin = len(self.words) // 8
        offset = max(anchor.a - anchor.b - margin, 0)
        window = block[offset : anchor.a - anchor.b + len(self.words) + margin]
        runs = SequenceMatcher(
            None, self.words, window, autojunk=False
        ).get_matching_blocks()[:-1]
        if not runs:
            return None
        while len(runs) > 1 and runs[0].size < min(
            anchor.size, runs[1].b - runs[0].b - runs[0].size
        ):
            runs.pop(0)
        while len(runs) > 1 and runs[-1].size < min(
            anchor.size, runs[-1].b - runs[-2].b - runs[-2].size
        ):
            runs.pop()
        first = runs[0].b
        stop = runs[-1].b + runs[-1].size
        matched = sum(run.size for run in runs)
        differences, changes, changed_words = [], [], 0
        for (a, b, size), (next_a, next_b, _) in pairwise(
            [(0, first, 0), *runs, (len(self.words), stop, 0)]
        ):
            missing = range(a + size, next_a)
            added = window[b + size : next_b]
            if missing or added:
                differences.append(
                    (" ".join(self.words[a + size : next_a]), " ".join(added))
                )
                if not self._allows(missing, added):
                    changes.append(differences[-1])
                    changed_words += len(missing) + len(added)
        similarity = matched / (matched + changed_words)
        return Alignment(
            offset + first, offset + stop, matched, similarity, differences, changes
        )

    def _allows(self, missing: range, added: list[str]) -> bool:
        if not added:
            return (self._optional | self._in_names).issuperset(missing)
        is_name = len(added) <= MAX_NAME_WORDS and not re.search(
            NON_NAME_WORD_PATTERN, " ".join(added)
        )
        return is_name and self._in_names.issuperset(
            missing or [missing.start - 1, missing.start]
        )


class LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], cues: str, min_similarity: float
    ):
        self._plain = _compressor()
        self._identifiers = {
            template.license.casefold(): template.license for template in templates
        }
        self._restricting = {
            template.license for template in templates if template.restricts
        }
        self._wordings = [
            CompiledTemplate(template, self._plain) for template in templates
        ]
        self._cues = re.compile(cues, re.IGNORECASE)
        self._min_similarity = min_similarity
        self._reach = (
            int(
                max(len(compiled.words) for compiled in self._wordings) / min_similarity
            )
            + 1
        )

    def scan(self, text: str) -> list[LicenseMatch]:
        matches = sorted(
            [*self._notices(text), *self._tags(text)], key=lambda match: match.start
        )
        ends = [0, *(match.end for match in matches)]
        starts = [*(match.start for match in matches[1:]), len(text)]
        return [
            self._in_context(text, *match_and_bounds)
            for match_and_bounds in zip(matches, ends, starts)
        ]

    def _notices(self, text: str) -> Iterator[LicenseMatch]:
        """Yield license notices, materializing one block of words at a time and masking the words of each match."""
        spans = np.fromiter(
            chain.from_iterable(map(re.Match.span, _WORD_PATTERN.finditer(text))),
            np.int64,
        ).reshape(-1, 2)
        starts, ends = spans.T
        cue_indices = (
            bisect_right(starts, cue.start()) - 1 for cue in self._cues.finditer(text)
        )
        for start, max_start in self._candidate_blocks(cue_indices):
            block = [
                _normalize_word(text[begin:end])
                for begin, end in spans[start : max_start + self._reach].tolist()
            ]
            while best_match := self._best_notice(block):
                compiled, gain, rank, alignment = best_match
                block[alignment.first : alignment.stop] = [""] * (
                    alignment.stop - alignment.first
                )
                first = start + alignment.first
                last = start + alignment.stop - 1
                closest = compiled.template.license
                # A match that starts later may be part of a longer notice, which the next block contains in full.
                if first <= max_start:
                    license_id = _resolve_license(closest, alignment.changes)
                    span = (int(starts[first]), int(ends[last]))
                    yield LicenseMatch(
                        license_id,
                        *span,
                        gain,
                        rank,
                        alignment.similarity,
                        alignment.differences,
                        closest,
                    )
                    ends[first : last + 1] = starts[first : last + 1]

    def _tags(self, text: str) -> Iterator[LicenseMatch]:
        """Yield SPDX tag matches, stripping `-only` and `-or-later` so that IDs are consistent with notice matches."""
        for tag in _SPDX_TAG_PATTERN.finditer(text):
            for term in _SPDX_TERM_PATTERN.finditer(text, *tag.span(1)):
                closest = self._identifiers.get(
                    re.sub("-(only|or-later)$", "", term[1].casefold())
                )
                license_id = (
                    UNKNOWN if closest is None else MODIFIED if term[2] else closest
                )
                differences = (
                    [] if license_id == closest else [(closest or "", term[0])]
                )
                yield LicenseMatch(
                    license_id,
                    *term.span(),
                    None,
                    None,
                    float(closest is not None),
                    differences,
                    closest,
                )

    def _in_context(
        self, text: str, match: LicenseMatch, previous_end: int, next_start: int
    ) -> LicenseMatch:
        """Return the match updated with any negation or restriction found between it and the adjacent matches."""
        before = text[
            max(previous_end, match.start - RESTRICTION_WINDOW_CHARS) : match.start
        ]
        after = text[match.end : min(next_start, match.end + RESTRICTION_WINDOW_CHARS)]
        modifiers = [re.search(NEGATION_PATTERN, before, re.IGNORECASE)]
        if match.closest not in self._restricting:
            modifiers += [
                re.search(RESTRICTION_PATTERN, context, re.IGNORECASE | re.VERBOSE)
                for context in (before, after)
            ]
        added = [
            ("", modifier[0].strip().casefold()) for modifier in modifiers if modifier
        ]
        license_id = MODIFIED if added and match.license != UNKNOWN else match.license
        return match._replace(license=license_id, differences=match.differences + added)

    def _candidate_blocks(self, cues: Iterator[int]) -> Iterator[tuple[int, int]]:
        """Yield word ranges of bounded length such that every notice containing a cue starts in one of them."""
        covered_until = -1
        for cue in cues:
            if cue > covered_until:
                covered_until = cue + self._reach
                yield max(cue - self._reach, 0), covered_until

    def _best_notice(
        self, block: list[str]
    ) -> tuple[CompiledTemplate, float, int, Alignment] | None:
        confirmed = [
            (compiled, gain, rank, alignment)
            for rank, (compiled, gain) in enumerate(self._leaders(block), start=1)
            if (alignment := compiled.align(block))
            and alignment.similarity >= self._min_similarity
        ]
        return max(
            confirmed,
            key=lambda entry: (entry[-1].matched, entry[-1].similarity),
            default=None,
        )

    def _leaders(self, block: list[str]) -> list[tuple[CompiledTemplate, float]]:
        """Return (template, gain) for templates that compress the block better than chance, by descending gain."""
        content = _join_and_pad(block)
        plain_size = len(self._plain.compress(content))
        gains = (
            (compiled, compiled.gain(content, plain_size))
            for compiled in self._wordings
        )
        return sorted(
            (entry for entry in gains if entry[1] >= MIN_GAIN),
            key=lambda entry: -entry[1],
        )


def _resolve_license(closest: str, changes: list[tuple[str, str]]) -> str:
    if any(
        re.search(LICENSE_NAME_PATTERN, words) for change in changes for words in change
    ):
        return UNKNOWN
    return MODIFIED if changes else closest


def _normalize_word(word: str) -> str:
    """Normalize case, spelling and version numbers for comparison, so that "3.0" matches "3"."""
    return SPELLING_VARIANTS.get(
        casefolded := word.casefold().removesuffix(".0"), casefolded
    )


def _find_bracketed_words(text: str, opening: str, closing: str) -> set[int]:
    """Return the indices of the words enclosed in the given brackets."""
    starts = enumerate(word.start() for word in _WORD_PATTERN.finditer(text))
    return {
        index
        for index, offset in starts
        if text.rfind(opening, 0, offset) > text.rfind(closing, 0, offset)
    }


def _join_and_pad(words: list[str]) -> bytes:
    """Join words and append non-word padding, since zstandard never starts a match in the last bytes of its input."""
    return f" {' '.join(words)} ".encode() + bytes(range(16))


def _compressor(
    dictionary: zstandard.ZstdCompressionDict | None = None,
) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False, write_dict_id=False
    )
