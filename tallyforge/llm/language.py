"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import CHUNK_BYTES, map_text_column, to_utf8_bytes
from tallyforge.llm.words import GOLDEN, TokenizedTexts, sizes_to_offsets, concat_ranges
from tallyforge.runtime import create_df_from_rows

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
LONGEST_SUBWORD, BUCKET_BITS = 4, 18
MAX_LANGUAGES = 1000
SNIPPETS_PER_STEP, LONGEST_SNIPPET = 64, 24
CALIBRATE_ON_EVERY, CALIBRATION_SNIPPETS = 5, 2000


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and training settings for the language model.

    The training sample consists of distinct, untruncated texts. Each language gets an equal share of
    ``sample_bytes`` and may exceed it by one text. No other text is collected to the driver.
    """

    sample_bytes: int = 6 * 2**20
    dimensions: int = 16
    steps_per_language: int = 100
    learning_rate: float = 2.0
    seed: int = 0


class LanguageModel(NamedTuple):
    """Classifier parameters. ``embeddings`` has one column per bucket; its last row is 1 if seen in training."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust_subwords: float = 0.0
    least_familiarity: float = 0.0
    log_priors: np.ndarray | float = 0.0

    def probabilities(
        self, mean_embeddings: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated softmax probabilities. The temperature decreases as a text's subword count grows."""
        scale = (
            self.sharpness
            * subword_counts
            / np.maximum(subword_counts + self.half_trust_subwords, 1)
        )
        logits = (
            np.einsum("td,dl->tl", mean_embeddings[:, :-1], self.weights)
            * scale[:, None]
            + self.log_priors
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _SubwordFeatures:
    """Hashed character n-grams for a batch of texts, computed once per distinct word from letters and marks only."""

    def __init__(self, texts: Sequence[bytes]):
        words = TokenizedTexts(texts)
        vocabulary, self.words = words.vocabulary()
        self.text_bounds = words.bounds
        vocab_text = (
            b"".join(b" %s \n" % word for word in vocabulary.to_pylist())
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(
            regex.sub(r"[^\p{L}\p{M} \n]+", "", vocab_text).encode("utf-32-le"), "<u4"
        )

        padded = np.pad(code_points, (0, LONGEST_SUBWORD), constant_values=ord("\n"))
        hashes = np.zeros(len(code_points), np.uint64)
        in_word = True
        has_letter = False
        buckets, is_subword = (
            np.empty((len(code_points), LONGEST_SUBWORD), dtype)
            for dtype in (np.int32, bool)
        )
        for offset in range(LONGEST_SUBWORD):
            next_chars = padded[offset : offset + len(code_points)]
            hashes = ((hashes ^ hashes >> 29) + next_chars) * GOLDEN
            in_word = in_word & (next_chars != ord("\n"))
            has_letter = has_letter | (next_chars > ord(" "))
            buckets[:, offset], is_subword[:, offset] = (
                hashes >> (64 - BUCKET_BITS),
                in_word & has_letter,
            )
        word_ends = np.flatnonzero(code_points == ord("\n")) * LONGEST_SUBWORD
        self.word_bounds = np.append(
            0, np.cumsum(is_subword, dtype=np.int32)[word_ends]
        )
        self.buckets = buckets[is_subword].astype(np.intp)

    def totals(self, embeddings: np.ndarray) -> np.ndarray:
        """Return one column per text: the sum of its subword embeddings, with the subword count in the last row."""
        word_totals = np.vstack(
            [
                _segment_sums(embeddings, self.buckets, self.word_bounds),
                np.diff(self.word_bounds),
            ]
        )
        return _segment_sums(word_totals, self.words, self.text_bounds)

    def snippets(
        self, text_indices: np.ndarray, max_words: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a random word span from each given text. Return the concatenated buckets and the span offsets."""
        word_counts = (
            self.text_bounds[text_indices + 1] - self.text_bounds[text_indices]
        )
        lengths = np.minimum(
            np.round(max_words ** rng.random(len(text_indices))).astype(np.int64),
            word_counts,
        )
        word_ids = self.words[
            concat_ranges(
                self.text_bounds[text_indices]
                + rng.integers(word_counts - lengths + 1),
                lengths,
            )
        ]
        sizes = self.word_bounds[word_ids + 1] - self.word_bounds[word_ids]
        return (
            self.buckets[concat_ranges(self.word_bounds[word_ids], sizes)],
            sizes_to_offsets(sizes)[sizes_to_offsets(lengths)],
        )


def _segment_sums(
    matrix: np.ndarray, column_indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the selected columns of ``matrix`` within each segment delimited by ``bounds``."""
    sums = np.zeros((len(matrix), len(bounds) - 1))
    non_empty = np.flatnonzero(np.diff(bounds))
    starts = bounds[non_empty]
    for row_sums, row in zip(sums, matrix):
        row_sums[non_empty] = np.add.reduceat(row.take(column_indices), starts)
    return sums


def _mean_embeddings(
    embeddings: np.ndarray, buckets: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff(bounds)
    return (
        _segment_sums(embeddings, buckets, bounds) / np.maximum(counts, 1)
    ).T, counts


def _embed_texts(
    embeddings: np.ndarray, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean embedding and subword count of each full text. Very long texts are processed in chunks."""
    starts = range(0, max(map(len, texts)) + 1, CHUNK_BYTES)
    totals = sum(
        _SubwordFeatures([text[start : start + CHUNK_BYTES] for text in texts]).totals(
            embeddings
        )
        for start in starts
    )
    return (totals[:-1] / np.maximum(totals[-1], 1)).T, totals[-1]


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on a bounded sample of ``(text, lang)`` rows, ignoring those with a null language or no letters.

    Stochastic gradient descent runs on random snippets from 80% of the sample, with languages sampled uniformly.
    The held-out 20% calibrates the probabilities and the subword coverage threshold below which a text is rejected.
    Class priors come from each language's share of all usable rows. The model does not depend on row order.
    If there are no usable rows, the model has no languages.
    """
    sample, row_counts = _sample_training_texts(labelled_df, config)
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.dimensions + 1, 2**BUCKET_BITS), np.float32)
    model = LanguageModel(
        list(sample), embeddings, rng.normal(size=(config.dimensions, len(sample)))
    )
    if not sample:
        return model

    stride = CALIBRATE_ON_EVERY
    _run_sgd(
        model,
        [
            [text for k, text in enumerate(texts, 1) if k % stride]
            for texts in sample.values()
        ],
        config,
        rng,
    )
    calibrated = _calibrate(
        model, [texts[stride - 1 :: stride] or texts for texts in sample.values()], rng
    )
    return calibrated._replace(log_priors=np.log([row_counts[lang] for lang in sample]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based only on the full ``text``.

    A text is rejected if its score is below ``min_score`` or too few of its subwords were seen in training (e.g. an
    unknown script). It still gets the most likely language, with ties broken alphabetically. Null texts, texts with
    no letters, and all texts if the model has no languages are labelled ``und`` with score 0 and rejected. Each input
    row yields one output row, including duplicates. Other columns are preserved unless an added one overwrites them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: list[bytes]) -> Sequence[Sequence]:
        local_model = LanguageModel(*broadcast_model.value)
        if not local_model.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        mean_embeddings, subword_counts = _embed_texts(local_model.embeddings, texts)
        probs = local_model.probabilities(mean_embeddings, subword_counts)
        has_letter = np.array(
            [
                regex.search(LETTER_PATTERN, text.decode(errors="replace")) is not None
                for text in texts
            ]
        )
        predictions = np.array([*local_model.languages, UNDETERMINED], object)[
            np.where(has_letter, probs.argmax(axis=1), -1)
        ]
        scores = probs.max(axis=1) * has_letter
        return (
            predictions,
            scores,
            ~has_letter
            | (scores < min_score)
            | (mean_embeddings[:, -1] < local_model.least_familiarity),
        )

    return map_text_column(
        docs,
        "text",
        "lang_pred string, score double, rejected boolean",
        lambda: predict_batch,
    )


def _sample_training_texts(
    labelled_df: DataFrame, config: TrainingConfig
) -> tuple[dict[str, list[bytes]], dict[str, int]]:
    """Return, per language, the distinct texts with the lowest hashes that fill its byte budget, and its row count."""
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    sample_key = F.xxhash64(F.lit(config.seed), "text") / 2.0**64 + 0.5
    texts_df = valid_df.select(
        F.col("lang").cast("string"),
        sample_key.alias("draw"),
        to_utf8_bytes("text").alias("text"),
    )
    stats_df = texts_df.groupBy("lang").agg(
        F.sum(F.length("text")), F.min("draw"), F.count("*")
    )
    lang_stats = stats_df.take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it cannot hold languages."
        )

    # Downsample each language to about twice its budget so the window sort stays small, even for common languages.
    bytes_per_lang = config.sample_bytes / max(len(lang_stats), 1)
    thresholds = [
        (lang, max(2 * bytes_per_lang / total_bytes, min_key))
        for lang, total_bytes, min_key, _ in lang_stats
    ]
    thresholds = F.broadcast(
        create_df_from_rows(
            labelled_df.sparkSession, thresholds, "lang string, cut double"
        )
    )
    downsampled_df = texts_df.join(thresholds, "lang").filter("draw <= cut").distinct()
    offset_sql = (
        "sum(length(text)) OVER (PARTITION BY lang ORDER BY draw, text) - length(text)"
    )
    sample_df = downsampled_df.selectExpr(
        "lang", f"{offset_sql} AS bytes_before", "text"
    ).filter(F.col("bytes_before") < bytes_per_lang)

    sample = {}
    for lang, _, text in sorted(sample_df.collect()):
        sample.setdefault(lang, []).append(bytes(text))
    return sample, {lang: count for lang, _, _, count in lang_stats}


def _sample_text_indices(
    texts_by_lang: list[list[bytes]], count: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample language labels uniformly and, for each, the flattened index of a random text in that language."""
    bounds = sizes_to_offsets(list(map(len, texts_by_lang)))
    labels = rng.integers(len(texts_by_lang), size=count)
    return labels, rng.integers(bounds[labels], bounds[labels + 1])


def _run_sgd(
    model: LanguageModel,
    texts_by_lang: list[list[bytes]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    features = _SubwordFeatures([text for texts in texts_by_lang for text in texts])
    model.embeddings[-1, features.buckets] = 1
    for learning_rate in np.linspace(
        config.learning_rate,
        0,
        config.steps_per_language * len(texts_by_lang),
        endpoint=False,
    ):
        labels, text_indices = _sample_text_indices(
            texts_by_lang, SNIPPETS_PER_STEP, rng
        )
        buckets, bounds = features.snippets(text_indices, LONGEST_SNIPPET, rng)
        mean_embeddings, counts = _mean_embeddings(model.embeddings, buckets, bounds)
        errors = model.probabilities(mean_embeddings, counts)
        errors[np.arange(len(labels)), labels] -= 1

        updates = (
            learning_rate * model.weights @ errors.T / np.maximum(counts, 1)
        ).astype(np.float32)
        for row, update in zip(model.embeddings, updates):
            np.subtract.at(row, buckets, np.repeat(update, counts))
        model.weights[:] -= (
            learning_rate * mean_embeddings[:, :-1].T @ errors / len(labels)
        )


def _calibrate(
    model: LanguageModel, texts_by_lang: list[list[bytes]], rng: np.random.Generator
) -> LanguageModel:
    """Grid-search the temperature that minimises log loss on held-out snippets and set the minimum subword coverage."""
    features = _SubwordFeatures([text for texts in texts_by_lang for text in texts])
    labels, text_indices = _sample_text_indices(
        texts_by_lang, CALIBRATION_SNIPPETS, rng
    )
    mean_embeddings, counts = _mean_embeddings(
        model.embeddings, *features.snippets(text_indices, 4 * LONGEST_SNIPPET, rng)
    )

    def log_loss(candidate: LanguageModel) -> float:
        # The epsilon bounds the loss so that a few mislabelled texts cannot flatten all probabilities.
        return -np.log(
            candidate.probabilities(mean_embeddings, counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-4
        ).mean()

    grid = product(
        np.geomspace(0.5, 32, 13).tolist(), [0.0, *np.geomspace(8, 512, 7).tolist()]
    )
    best_model = min(
        (
            model._replace(sharpness=scale, half_trust_subwords=midpoint)
            for scale, midpoint in grid
        ),
        key=log_loss,
    )
    seen_counts, total_counts = features.totals(model.embeddings[-1:])
    return best_model._replace(
        least_familiarity=float(
            np.quantile(seen_counts / np.maximum(total_counts, 1), 0.01)
        )
        / 2
    )
