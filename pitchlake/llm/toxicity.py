"""Score toxicity by weak supervision.

1. Labeling functions (lexicons and regex patterns) vote on every document. Some lexicons are built
   in; others are mined from the available labels to cover other languages and local slang.
2. A generative label model estimates the accuracies and correlations of the labeling functions from
   all documents' votes, and converts each document's votes into a probabilistic label.
3. A linear classifier over votes and unigrams is trained on those labels and scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from pitchlake.llm.arrays import (
    run_start_mask,
    flatten_lists,
    batch_by_size,
    segment_ids,
    segment_sums,
    to_lists,
)
from pitchlake.llm.dataflow import (
    deduplicate_by_key,
    store,
    select_texts,
    training_sample,
)
from pitchlake.llm.near_dedup import SimilarityConfig, near_duplicate_classes
from pitchlake.llm.texts import Words, chunk_batches, extract_terms
from pitchlake.llm.weak_supervision import (
    LabelModel,
    fit_label_model,
    fit_logistic_regression,
)
from pitchlake.relational import aggregate

MAX_TRAINING_ROWS = 100_000

# Common abusive words in English, German, French and Spanish, by category.
LEXICONS = {
    "stupidity": "crétin dumb dummkopf estúpido fool idiot idiota idiots imbecile imbécil"
    " imbécile moron morons stupid trottel",
    "ridicule": "clown coward creep freak jerk loser losers payaso versager",
    "contempt": "despicable disgusting minable pathetic repulsive useless vile widerlich worthless",
    "dehumanising": "abschaum escoria filth garbage ordure parasite scum subhuman trash vermin",
    "profanity": "arschloch asshole bastard bitch connard fuck fucking gilipollas merde mierda"
    " shit",
}
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?"
    r"(?:fool|idiot|loser|moron)\b",
    "threat": r"(?i)\b(?:(?:hurt|kill|punch) you(?:rself)?|(?:hope|wish) you (?:die|rot))\b",
    "dismissal": r"(?i)\b(?:get lost|go to hell|nobody likes you|shut up)\b",
    "masked_profanity": r"(?i)\b(?:f[*@#]+(?:c?k|ing)|sh[*!1]t|b[*!1]tch|[i1]d[1!][o0]t)\b",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!!",
}
MINED_LEXICONS = ("mined_a", "mined_b", "mined_c", "mined_tentative")
LABELING_FUNCTIONS = (
    *PATTERNS,
    *LEXICONS,
    *MINED_LEXICONS,
    "several_hits",
    "dense_hits",
)

# Minimum log-likelihood ratio for mining a term as toxic: with high confidence (from a vocabulary
# of a few hundred thousand) or tentatively (from the documents that no lexicon covers yet).
_CERTAIN, _TENTATIVE = 12.0, 6.0
# With many labels, even common words reach significance, but would only bloat the feature vectors.
_MIN_ODDS_RATIO = 4
_HIT_DENSITY_THRESHOLD = 0.005
# Looser than for deduplication, because even heavily edited copies share the original's rare words.
_NEAR_DUPLICATE_CONFIG = SimilarityConfig(
    shingle_words=3, percent=50, bands=64, rows_per_band=3
)


@dataclass(frozen=True)
class ToxicityModel:
    """The ``lexicons`` and a classifier with a weight per labeling function and vocabulary word."""

    vocabulary: list[str]
    lexicons: dict[str, list[str]]
    label_model: LabelModel
    bias: float
    weights: np.ndarray


def fit_and_score(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> tuple[ToxicityModel, DataFrame]:
    """Fit a model and score ``docs`` as :func:`score_toxicity` does, without rereading them.

    ``labels`` holds a ``toxic`` flag for a subset of ``doc_id`` values. It may be empty; null
    labels are ignored, and conflicting ones count as toxic. The label model uses all rows. Term
    counts use all labelled rows, but each near-duplicate cluster counts once per label. Texts are
    linked as near-duplicates only if their 3-gram sets have an exact Jaccard similarity >= 0.5.

    The classifier and the tentative lexicon are fitted on at most ``max_training_rows`` documents.
    """
    texts = select_texts(deduplicate_by_key(docs))
    known_labels = store(
        aggregate(labels.dropna(subset="toxic"), ["doc_id"], "max(toxic != 0) AS toxic")
    )
    examples = store(_deduplicate_examples(texts, known_labels.lookup())).lookup()
    ranked_terms = _rank_toxic_terms(texts, examples)

    lexicons = {name: words.split() for name, words in LEXICONS.items()}
    builtin_terms = [word for words in lexicons.values() for word in words]
    vocabulary = list(dict.fromkeys(builtin_terms + [row.term for row in ranked_terms]))
    signals = store(_extract_signals(texts, vocabulary)).rows

    confident_terms = [
        row.term
        for row in ranked_terms
        if row.evidence >= _CERTAIN and row.precision >= 0.5
    ]
    lexicons |= {
        name: confident_terms[index::3] for index, name in enumerate(MINED_LEXICONS[:3])
    }
    distinct_words = signals.selectExpr("doc_id", "array_distinct(words) AS words")
    sample = training_sample(distinct_words.join(examples, "doc_id"), max_training_rows)
    lexicons[MINED_LEXICONS[3]] = _select_covering_terms(
        sample, vocabulary, set(builtin_terms + confident_terms)
    )

    features_df = _with_features(signals, vocabulary, lexicons).join(
        known_labels.lookup(), "doc_id", "left"
    )
    vote_counts = aggregate(
        features_df, ["votes", "toxic"], "count(*) AS seen"
    ).toArrow()
    vote_counts = vote_counts.sort_by([("votes", "ascending"), ("toxic", "ascending")])
    label_model = fit_label_model(
        _unpack_votes(vote_counts),
        vote_counts["seen"].to_numpy(),
        _extract_labels(vote_counts),
    )

    sample = training_sample(features_df, max_training_rows)
    sample_labels = _extract_labels(sample)
    targets = np.where(
        np.isnan(sample_labels),
        label_model.posterior(_unpack_votes(sample)),
        sample_labels,
    )
    row_indices, feature_indices = flatten_lists(sample["features"].combine_chunks())
    bias, weights = fit_logistic_regression(
        row_indices, feature_indices, targets, len(LABELING_FUNCTIONS) + len(vocabulary)
    )
    model = ToxicityModel(vocabulary, lexicons, label_model, bias, weights)
    return model, _compute_scores(signals, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a ``score`` in [0, 1] and a ``predicted`` label (1 if score >= 0.5) per ``doc_id``.

    The score depends only on the document's full text. A null or empty text gets the score of a
    text with no active features.
    """
    return _compute_scores(
        _extract_signals(select_texts(deduplicate_by_key(docs)), model.vocabulary),
        model,
    )


def _compute_scores(signals: DataFrame, model: ToxicityModel) -> DataFrame:
    weights_expr = _array_literal(model.weights.tolist(), "double")
    margin_expr = (
        f"aggregate(features, {model.bias!r}D, (total, n) -> total + {weights_expr}[n])"
    )
    features_df = _with_features(signals, model.vocabulary, model.lexicons)
    scored_df = features_df.selectExpr(
        "doc_id", f"1 / (1 + exp(-{margin_expr})) AS score"
    )
    return scored_df.selectExpr("*", "int(score >= 0.5) AS predicted")


def _deduplicate_examples(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep one example per label and near-duplicate cluster, to avoid mining all of its words."""
    clusters = near_duplicate_classes(
        texts.join(labels, "doc_id", "left_semi"), _NEAR_DUPLICATE_CONFIG
    )
    labelled_clusters = clusters.join(labels, "doc_id")
    representatives = aggregate(
        labelled_clusters, ["component_id", "toxic"], "min(doc_id) AS doc_id"
    )
    return representatives.drop("component_id")


def _rank_toxic_terms(texts: DataFrame, examples: DataFrame) -> list:
    """Return terms associated with toxic labels, strongest first, with evidence and precision."""

    def count_batch_terms(batch: pa.RecordBatch) -> pa.Table:
        words = extract_terms(batch["text"])
        encoded = _word_strings(words).dictionary_encode()
        pairs = np.sort(segment_ids(words.counts) << 32 | encoded.indices.to_numpy())
        row_indices, term_ids = np.divmod(pairs[run_start_mask(pairs)], 1 << 32)
        toxic_counts = np.bincount(
            term_ids, batch["toxic"].to_numpy(False)[row_indices]
        ).astype(np.int64)
        return pa.table(
            {
                "term": encoded.dictionary,
                "toxic": toxic_counts,
                "seen": np.bincount(term_ids),
            }
        )

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tables in batch_by_size(
            map(count_batch_terms, chunk_batches(batches)), len, 500_000
        ):
            by_term = pa.concat_tables(tables).group_by("term", use_threads=False)
            yield from by_term.aggregate(
                [("toxic", "sum"), ("seen", "sum")]
            ).to_batches()
        # Workers are reused and would otherwise hold the aggregation's memory in all later stages.
        pa.default_memory_pool().release_unused()

    (base_rate,) = examples.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()
    partial_counts = texts.join(examples, "doc_id").mapInArrow(
        count_partition_terms, "term string, toxic_sum long, seen_sum long"
    )
    counts = aggregate(
        partial_counts, ["term"], "sum(toxic_sum) AS toxic", "sum(seen_sum) AS seen"
    )
    evidence_expr = (
        f"toxic * ln(toxic / seen / {base_rate}) + (seen - toxic)"
        f" * ln(greatest(seen - toxic, 1) / seen / {1 - base_rate})"
    )
    min_odds = _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    candidates = counts.filter(f"toxic >= 2 AND toxic >= {min_odds} * (seen - toxic)")
    scored_terms = candidates.selectExpr(
        "term", f"{evidence_expr} AS evidence", "toxic / seen AS precision"
    )
    return scored_terms.orderBy(desc("evidence"), "term").collect()


def _select_covering_terms(
    sample: pa.Table, vocabulary: list[str], lexicon_terms: set[str]
) -> list[str]:
    """Greedily select terms to cover the toxic examples that contain none of ``lexicon_terms``."""
    row_indices, term_ids = flatten_lists(sample["words"].combine_chunks())
    row_indices, term_ids = np.divmod(np.unique(row_indices << 32 | term_ids), 1 << 32)
    is_toxic = _extract_labels(sample) == 1
    vocab_size = len(vocabulary)
    selected_terms = []
    non_toxic_counts = np.bincount(term_ids, ~is_toxic[row_indices], vocab_size)
    uncovered = is_toxic.copy()
    uncovered[
        row_indices[np.array([word in lexicon_terms for word in vocabulary])[term_ids]]
    ] = False
    base_rate = (uncovered.sum() + 1) / (uncovered.sum() + (~is_toxic).sum() + 2)
    while True:
        hits = np.bincount(term_ids, uncovered[row_indices], vocab_size)
        evidence = np.where(
            hits >= 2 + 2 * non_toxic_counts,
            (non_toxic_counts - hits) * np.log(base_rate),
            0,
        )
        best_term_id = int(np.argmax(evidence))
        if evidence[best_term_id] < _TENTATIVE:
            return selected_terms
        selected_terms.append(vocabulary[best_term_id])
        uncovered[row_indices[term_ids == best_term_id]] = False


def _extract_signals(texts: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Extract each text's word count, bitmask of matched patterns and vocabulary term IDs."""
    schema = "doc_id long, length long, patterns long, words array<int>"
    return texts.mapInArrow(partial(_extract_batch_signals, vocabulary), schema)


def _extract_batch_signals(
    vocabulary: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocab_array = pa.array(vocabulary)
    for batch in chunk_batches(batches):
        words = extract_terms(batch["text"])
        term_ids = pc.index_in(_word_strings(words), vocab_array)
        counts = segment_sums(term_ids.is_valid().to_numpy(False), words.offsets)
        matches = [
            pc.match_substring_regex(batch["text"], regex)
            for regex in PATTERNS.values()
        ]
        pattern_masks = (np.column_stack(matches) << np.arange(len(matches))).sum(
            axis=1
        )
        columns = [
            batch["doc_id"],
            words.counts,
            pattern_masks,
            to_lists(term_ids.drop_null(), counts),
        ]
        yield pa.record_batch(columns, ["doc_id", "length", "patterns", "words"])


def _with_features(
    signals: DataFrame, vocabulary: list[str], lexicons: dict[str, list[str]]
) -> DataFrame:
    """Compute ``votes`` (one bit per labeling function) and the indices of active ``features``."""
    term_to_id = {word: index for index, word in enumerate(vocabulary)}
    masks = [0] * len(vocabulary)
    for name, words in lexicons.items():
        for word in words:
            masks[term_to_id[word]] |= 1 << LABELING_FUNCTIONS.index(name)
    hits_expr = f"filter(transform(words, n -> {_array_literal(masks, 'int')}[n]), mask -> mask > 0)"
    votes_expr = (
        "aggregate(hits, patterns, (bits, mask) -> bits | mask)"
        f" | IF(size(hits) > 1, {1 << LABELING_FUNCTIONS.index('several_hits')}, 0)"
        f" | IF(size(hits) > {_HIT_DENSITY_THRESHOLD} * length, {1 << LABELING_FUNCTIONS.index('dense_hits')}, 0)"
    )
    vote_features_expr = f"filter(sequence(0, {len(LABELING_FUNCTIONS) - 1}), n -> bit_get(votes, n) = 1)"
    word_features_expr = (
        f"transform(array_distinct(words), n -> n + {len(LABELING_FUNCTIONS)})"
    )
    votes_df = signals.selectExpr("*", f"{hits_expr} AS hits").selectExpr(
        "*", f"{votes_expr} AS votes"
    )
    return votes_df.selectExpr(
        "doc_id",
        "votes",
        f"concat({vote_features_expr}, {word_features_expr}) AS features",
    )


def _array_literal(values: list, sql_type: str) -> str:
    """Build SQL for a constant array, encoded as one string so large vocabularies parse quickly."""
    return f"CAST(split('{' '.join(map(repr, values))}', ' ') AS array<{sql_type}>)"


def _word_strings(words: Words) -> pa.StringArray:
    return words.texts.slices(words.starts, words.ends).view(pa.string())


def _unpack_votes(table: pa.Table) -> np.ndarray:
    return table["votes"].to_numpy()[:, None] >> np.arange(len(LABELING_FUNCTIONS)) & 1


def _extract_labels(table: pa.Table) -> np.ndarray:
    return table["toxic"].cast(pa.float64()).to_numpy()
