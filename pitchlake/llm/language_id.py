"""Identify the language of web pages by combining four kinds of evidence with Bayes' rule.

The posterior P(language | page) is proportional to

    P(text | language) * P(declared tag | language) * P(language | host)

The text model is trained on labelled documents. The reliability of declared tags and each host's
language distribution are estimated from the pages' own text scores in one grouped aggregation.
Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and
TLD towards the whole crawl, weighted by the TLD's country. A page is excluded from its own prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
)

from pitchlake.llm.arrays import GOLDEN_RATIO_64, segment_sums, to_lists
from pitchlake.llm.dataflow import deduplicate_by_key, store
from pitchlake.llm.texts import Texts, chunk_batches
from pitchlake.relational import aggregate

UNDETERMINED = "und"

# The model matrix has at most MAX_LANGUAGES rows and 2**TRIGRAM_BITS hashed byte trigram columns.
MAX_LANGUAGES = 256
TRIGRAM_BITS = 16

# Weight of the parent's prior in a group's estimate, as a pseudo-count of pages.
SMOOTHING = 8.0
# Prior assumptions about declared tags and country-code TLDs, updated by the observed pages.
DECLARED_ACCURACY = 0.9
COUNTRY_ODDS = 20.0

# Country-code TLDs where each language is a primary language.
COUNTRY_SUFFIXES = {
    "ar": "ae dz eg ma sa",
    "de": "at ch de li lu",
    "en": "au ca ie nz uk us za",
    "es": "ar bo cl co cu ec es mx pe uy ve",
    "fr": "be ca ch fr lu mc sn",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "by ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}

_HOST_LEVELS = ("suffix", "domain", "host")
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)"
    r"|<[^<>]*>|&#?\w+;"
)
_LANG_TAG_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_LANG_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANG_TAG_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANG_TAG_PATTERN}",
)
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|com?|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"

# Byte lookup table: lowercases ASCII letters, maps other ASCII to a space, keeps non-ASCII bytes.
_LETTERS = np.frombuffer(
    re.sub(rb"[^a-z\x80-\xFF]", b" ", bytes(range(256)).lower()), np.uint8
)


@dataclass(frozen=True)
class TextModel:
    """The log probability of each hashed trigram (columns) in each language (rows)."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model per ``lang`` on each document's full ``text``; skip unlabelled rows."""
    labelled_df = docs.selectExpr("lower(lang) AS lang", "text").filter("lang != ''")
    partial_counts_df = labelled_df.mapInArrow(
        _count_trigrams, "lang string, trigram long, seen long"
    )
    totals_df = store(
        aggregate(partial_counts_df, ["lang", "trigram"], "sum(seen) AS seen")
    ).rows
    language_rows = (
        totals_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with over {MAX_LANGUAGES} languages."
        )

    totals = totals_df.toArrow()
    counts = np.zeros((max(len(languages), 1), 1 << TRIGRAM_BITS))
    row = pc.index_in(totals["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[row, totals["trigram"].to_numpy()] = totals["seen"].to_numpy()
    probs = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    # Texts may quote other languages, so smooth to keep a single trigram from ruling one out.
    smoothed = 0.95 * probs + 0.04 * probs.mean(axis=0) + 0.01 / probs.shape[1]
    return TextModel(
        tuple(languages or [UNDETERMINED]), np.log(smoothed).astype(np.float32)
    )


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Return the most likely ``lang`` and its posterior ``confidence`` for each ``page_id``.

    ``text_lang``, ``declared_lang``, ``host`` and ``suffix`` hold the evidence and are null when it
    is missing. A page without text or a URL is classified on the remaining evidence, falling back
    to the crawl-wide prior. Ties go to the first language by code. An empty model returns ``und``.
    """
    evidence_df = store(
        _extract_evidence(deduplicate_by_key(pages, "page_id", "html"), model)
    ).rows
    stack_args = (
        "'all', '', 'tagged', IF(declared IS NULL, NULL, ''), 'declared', declared"
    )
    stack_args += "".join(f", '{level}', {level}" for level in _HOST_LEVELS)
    sum_exprs = ", ".join(f"sum(own[{i}])" for i in range(len(model.languages)))
    unpivoted_df = evidence_df.selectExpr(
        f"stack(6, {stack_args}) AS (level, key)", "own"
    )
    group_counts = store(
        aggregate(
            unpivoted_df.dropna(), ["level", "key"], f"array({sum_exprs}) AS tally"
        )
    )

    lookup_df = group_counts.lookup()
    for level in ("declared", *_HOST_LEVELS):
        level_df = (
            lookup_df.filter(col("level") == level)
            .drop("level")
            .toDF(level, f"{level}_tally")
        )
        evidence_df = evidence_df.join(level_df, level, "left")
    overall = dict(
        group_counts.rows.filter("level IN ('all', 'tagged')").drop("key").collect()
    )
    return evidence_df.mapInArrow(
        partial(_combine_evidence, model.languages, overall),
        "page_id long, lang string, confidence double, text_lang string, declared_lang string,"
        " host string, suffix string",
    )


def _extract_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract each page's URL parts, declared tag and text-only probabilities (``own``)."""

    def extract_or_null(column: Column | str, pattern: str) -> Column:
        return nullif(regexp_extract(column, pattern, 1), lit(""))

    parsed_df = pages.select(
        col("page_id").cast("long"),
        extract_or_null(lower("url"), _HOST_PATTERN).alias("host"),
        lower(
            coalesce(
                *(
                    extract_or_null("html", regex)
                    for regex in _LANG_DECLARATION_PATTERNS
                )
            )
        ).alias("declared"),
        make_valid_utf8("html").alias("html"),
    )
    schema = "page_id long, host string, declared string, own array<double>"
    return parsed_df.mapInArrow(partial(_score_texts, model), schema).withColumns(
        {
            "domain": extract_or_null("host", _DOMAIN_PATTERN),
            "suffix": extract_or_null("host", r"\.([^.0-9][^.]*)$"),
        }
    )


def _score_texts(
    model: TextModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "html"):
        trigrams, offsets = _hash_trigrams(
            pc.replace_substring_regex(batch["html"], _MARKUP_PATTERN, " ")
        )
        log_likelihoods = [
            segment_sums(row[trigrams], offsets) for row in model.log_probabilities
        ]
        # Overlapping trigrams are highly correlated, so use an effective sample size of sqrt(n).
        num_trigrams = np.diff(offsets)[:, None]
        tempered = np.column_stack(log_likelihoods) / np.sqrt(num_trigrams.clip(min=1))
        text_probs = _normalize_rows(
            np.exp(tempered - tempered.max(axis=1, keepdims=True))
        ) * (num_trigrams > 0)
        probs_column = to_lists(text_probs.ravel(), np.full(*text_probs.shape))
        yield batch.drop_columns("html").append_column("own", probs_column)


def _combine_evidence(
    languages: tuple[str, ...],
    overall: dict[str, list[float]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    codes = pa.array(languages)
    zeros = [0.0] * len(languages)

    def to_matrix(column: pa.ListArray) -> np.ndarray:
        return column.fill_null(zeros).flatten().to_numpy().reshape(-1, len(languages))

    def build_isin_mask(
        column: pa.Array, value_sets: Iterable[list[str]]
    ) -> np.ndarray:
        return np.column_stack(
            [pc.is_in(column, pa.array(values, pa.string())) for values in value_sets]
        )

    for batch in batches:
        text_probs = to_matrix(batch["own"])
        counts = {
            level: to_matrix(batch[f"{level}_tally"])
            for level in ("declared", *_HOST_LEVELS)
        }
        counts |= {
            level: np.array(overall.get(level, zeros)) for level in ("all", "tagged")
        }
        leave_one_out = {
            level: (count - text_probs).clip(min=0) for level, count in counts.items()
        }

        matches_tld = build_isin_mask(
            batch["suffix"], (COUNTRY_SUFFIXES.get(c, "").split() for c in languages)
        )
        prior = _normalize_rows(
            (leave_one_out["all"] + 1) * np.where(matches_tld, COUNTRY_ODDS, 1)
        )
        for level in _HOST_LEVELS:
            prior = _normalize_rows(leave_one_out[level] + SMOOTHING * prior)

        matches_tag = build_isin_mask(batch["declared"], ([code] for code in languages))
        tag_prior = np.where(
            matches_tag, DECLARED_ACCURACY, (1 - DECLARED_ACCURACY) / len(languages)
        )
        tag_likelihood = (leave_one_out["declared"] + SMOOTHING * tag_prior) / (
            leave_one_out["tagged"] + SMOOTHING
        )
        tag_likelihood[batch["declared"].is_null()] = 1

        missing_text = ~text_probs.any(axis=1)
        posterior = _normalize_rows(
            prior * tag_likelihood * np.where(missing_text[:, None], 1, text_probs)
        )
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "lang": codes.take(posterior.argmax(axis=1)),
                "confidence": posterior.max(axis=1).round(6),
                "text_lang": codes.take(
                    pa.array(text_probs.argmax(axis=1), mask=missing_text)
                ),
                "declared_lang": batch["declared"],
                "host": batch["host"],
                "suffix": batch["suffix"],
            }
        )


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            counts = counts_by_lang.setdefault(
                lang, np.zeros(1 << TRIGRAM_BITS, np.int64)
            )
            for chunk in chunk_batches([batch.filter(pc.equal(batch["lang"], lang))]):
                counts += np.bincount(
                    _hash_trigrams(chunk["text"])[0], minlength=len(counts)
                )
    for lang, counts in counts_by_lang.items():
        trigrams = np.flatnonzero(counts)
        columns = [pa.repeat(lang, len(trigrams)), trigrams, counts[trigrams]]
        yield pa.record_batch(columns, ["lang", "trigram", "seen"])


def _hash_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of trigrams whose middle byte is a letter, and each text's offsets."""
    texts = Texts(column)
    texts.data[:] = _LETTERS[texts.data]
    letter_positions = np.flatnonzero(texts.data != ord(" "))
    trigrams = (
        np.roll(texts.data, 1)[letter_positions] | texts.grams(2)[letter_positions] << 8
    )
    hashes = (trigrams * GOLDEN_RATIO_64 >> 64 - TRIGRAM_BITS).view(np.int64)
    return hashes, np.searchsorted(letter_positions, texts.offsets)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
