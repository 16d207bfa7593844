"""Test feature encodings and logistic regression models against plain Python and NumPy references."""

import hashlib
import math
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from tallyforge import cli
from tallyforge.operators import categorical
from tallyforge.operators.descent import GradientDescent
from tallyforge.operators.splits import split_dataset
from tallyforge.plans import clicks, ingest_sql
from tallyforge.runtime import create_df_from_rows
from tallyforge.settings import BROADCAST_BYTES
from tallyforge.sources.readers import read_ads
from tallyforge.sources.tables import read_table
from tallyforge.streaming.clicks import stream_click_scoring
from tests.support import (
    assert_rows_equal,
    recorded_work,
    run_sql,
    session_settings,
    get_expected_split,
    collect_tuples,
    write_data_dir,
)

INTERCEPT_KEY = (-1, "")
SMALL_PARAM_GRID = [
    GradientDescent(1.0, 1e-6, 3),
    GradientDescent(10.0, 1e-3, 2),
    GradientDescent(3.0, 0.1, 4),
]


def onehot(fields: list[str]) -> list:
    return [INTERCEPT_KEY, *enumerate(fields)]


def hashed(fields: list[str], buckets: int = 2**15) -> list:
    feature_strings = {f"{value}{field}" for field, value in enumerate(fields)}
    return [
        -1,
        *(
            int.from_bytes(hashlib.md5(text.encode()).digest()) % buckets
            for text in feature_strings
        ),
    ]


class SparseAdMatrix:
    """Ad records as a sparse matrix in coordinate (COO) format, with one column per feature across all splits."""

    def __init__(self, data_dir: str, encode: Callable[[list[str]], list]):
        self.ids, labels, fields = zip(
            *collect_tuples(run_sql(data_dir, ingest_sql.TYPED_ADS))
        )
        self.labels, self.splits = np.array(labels), np.array(
            [get_expected_split(line_id) for line_id in self.ids]
        )
        self.train = self.splits == "train"
        self.columns = {}
        features = [
            (k, feature) for k, row in enumerate(fields) for feature in encode(row)
        ]
        coordinates = [
            (k, self.columns.setdefault(feature, len(self.columns)))
            for k, feature in features
        ]
        self.row, self.column = np.array(coordinates).T
        self.trained = np.bincount(self.column, self.train[self.row]) > 0

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column])

    def gradient(self, weights: np.ndarray, l2: float) -> np.ndarray:
        errors = self.train * (1 / (1 + np.exp(-self.margins(weights))) - self.labels)
        return (
            l2 * weights + np.bincount(self.column, errors[self.row]) / self.train.sum()
        )

    def descend(self, params: GradientDescent) -> np.ndarray:
        weights = np.append(1.0, np.zeros(len(self.columns) - 1))
        for t in range(1, params.iterations + 1):
            weights = weights - params.step / math.sqrt(t) * self.gradient(
                weights, params.l2
            )
        return weights

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(weights), -20, 20)))

    def losses(self, probs: np.ndarray | float) -> np.ndarray:
        return -np.log(np.where(self.labels == 1, probs, 1 - probs))

    def validation_loss(self, params: GradientDescent) -> float:
        return self.losses(self.probabilities(self.descend(params)))[
            self.splits == "validation"
        ].mean()

    def validation_scores(self) -> tuple[np.ndarray, np.ndarray]:
        validation_mask = self.splits == "validation"
        return (
            self.probabilities(self.descend(clicks.ONEHOT_PARAMS))[
                validation_mask
            ].round(9),
            self.labels[validation_mask],
        )

    def named(self, weights: np.ndarray) -> dict:
        return {
            feature: weights[k]
            for feature, k in self.columns.items()
            if self.trained[k]
        }


def load_split_ads(spark, data_dir):
    return split_dataset(read_ads(spark, f"{data_dir}/ad_lines.parquet"))


def test_onehot_weights(spark, some_data):
    ads = SparseAdMatrix(some_data, onehot)
    expected = [
        (*feature, weight)
        for feature, weight in ads.named(ads.descend(clicks.ONEHOT_PARAMS)).items()
    ]
    assert_rows_equal(clicks.onehot_logistic_fit(spark, some_data), expected, 1e-10)


def test_probabilities_and_losses(spark, some_data):
    ads = SparseAdMatrix(some_data, onehot)
    probs = ads.probabilities(ads.descend(clicks.ONEHOT_PARAMS))
    losses = ads.losses(probs)
    assert_rows_equal(
        clicks.click_probability(spark, some_data),
        zip(ads.ids, ads.splits, ads.labels, probs, losses),
    )
    mean_losses = [
        (name, count, losses[ads.splits == name].mean())
        for name, count in Counter(ads.splits).items()
    ]
    assert_rows_equal(clicks.onehot_log_loss(spark, some_data), mean_losses)


def test_streaming_scores(spark, odd_data):
    ads = SparseAdMatrix(odd_data, onehot)
    unseen_counts = np.bincount(ads.row, ~ads.trained[ads.column])
    expected = zip(
        ads.ids, ads.probabilities(ads.descend(clicks.ONEHOT_PARAMS)), unseen_counts
    )
    assert_rows_equal(stream_click_scoring(spark, odd_data), expected)


def compute_roc_points(scores: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
    for rank, score in enumerate(sorted(set(scores), reverse=True), start=1):
        true_pos, false_pos = (
            int(((scores >= score) & (labels == label)).sum()) for label in (1, 0)
        )
        yield rank, score, true_pos, false_pos, true_pos / labels.sum(), false_pos / (
            1 - labels
        ).sum()


def test_roc_curve(spark, some_data):
    scores, labels = SparseAdMatrix(some_data, onehot).validation_scores()
    assert_rows_equal(
        clicks.roc_curve(spark, some_data), compute_roc_points(scores, labels)
    )
    pairwise_signs = np.sign(
        np.subtract.outer(scores[labels == 1], scores[labels == 0])
    )
    assert_rows_equal(
        clicks.roc_auc(spark, some_data),
        [(*pairwise_signs.shape, (1 + pairwise_signs.mean()) / 2)],
    )


def test_baseline_onehot_and_hashed_losses_with_full_iterations(spark, sample_data):
    onehot_ads = SparseAdMatrix(sample_data, onehot)
    hashed_ads = SparseAdMatrix(sample_data, hashed)
    best_params = min(clicks.HASHED_PARAM_GRID, key=hashed_ads.validation_loss)
    probs_by_model = {
        ("baseline", None, None): hashed_ads.labels[hashed_ads.train].mean(),
        ("onehot", 10.0, 1e-6): onehot_ads.probabilities(
            onehot_ads.descend(clicks.ONEHOT_PARAMS)
        ),
        ("hashed", best_params.step, best_params.l2): hashed_ads.probabilities(
            hashed_ads.descend(best_params)
        ),
    }
    expected = [
        (
            name,
            split,
            count,
            step,
            l2,
            hashed_ads.losses(probs)[hashed_ads.splits == split].mean(),
        )
        for (name, step, l2), probs in probs_by_model.items()
        for split, count in Counter(hashed_ads.splits).items()
    ]
    assert_rows_equal(clicks.click_rate_prediction(spark, sample_data), expected)


def test_hyperparameter_sweep_with_full_iterations(spark, odd_data):
    ads = SparseAdMatrix(odd_data, hashed)
    expected = [
        (k, p.step, p.l2, ads.validation_loss(p))
        for k, p in enumerate(clicks.HASHED_SWEEP_GRID, start=1)
    ]
    assert_rows_equal(clicks.hashed_step_penalty_sweep(spark, odd_data), expected)


def test_model_comparison_writes_validation_roc_curve_and_accepts_custom_bucket_count(
    spark, odd_data, tmp_path
):
    ads_path = f"{odd_data}/ad_lines.parquet"
    tables = clicks.compare_click_models(
        spark, ads_path, str(tmp_path), grid=SMALL_PARAM_GRID, buckets=37
    )
    assert_rows_equal(
        tables["onehot_roc_curve"],
        compute_roc_points(*SparseAdMatrix(odd_data, onehot).validation_scores()),
    )
    assert tables["hashed_weights"].count() == 38


def test_param_grids_vary_l2_fastest():
    assert [(p.step, p.l2) for p in clicks.HASHED_PARAM_GRID] == [
        (1, 1e-6),
        (1, 1e-3),
        (10, 1e-6),
        (10, 1e-3),
    ]
    assert [(p.step, p.l2) for p in clicks.HASHED_SWEEP_GRID[5:7]] == [
        (3, 1e-2),
        (6, 1e-7),
    ]
    assert len(clicks.HASHED_SWEEP_GRID) == 36 and {
        p.iterations for p in clicks.HASHED_PARAM_GRID + clicks.HASHED_SWEEP_GRID
    } == {500}


@pytest.mark.parametrize("models_per_broadcast", [3, 2, 0])
def test_hashed_grid_search_is_independent_of_broadcast_limit(
    spark, odd_data, tmp_path, models_per_broadcast
):
    ads = SparseAdMatrix(odd_data, lambda fields: hashed(fields, 37))
    losses = [ads.validation_loss(params) for params in SMALL_PARAM_GRID]
    with session_settings(spark, {BROADCAST_BYTES.key: 8 * 38 * models_per_broadcast}):
        tables = clicks.tune_hashed_model(
            spark,
            f"{odd_data}/ad_lines.parquet",
            str(tmp_path),
            SMALL_PARAM_GRID,
            buckets=37,
        )
    expected_grid = [
        (k + 1, p.step, p.l2, losses[k], losses[k] == min(losses))
        for k, p in enumerate(SMALL_PARAM_GRID)
    ]
    assert_rows_equal(tables["hashed_grid"], expected_grid)
    assert_rows_equal(
        tables["hashed_weights"],
        ads.named(ads.descend(SMALL_PARAM_GRID[np.argmin(losses)])).items(),
    )


def test_frequent_unseen_value_does_not_skew_partitions(spark, as_if_large):
    records_df = spark.range(3000).selectExpr(
        "id AS line_id", "array(IF(id % 3 = 0, 'new', string(id))) AS fields"
    )
    dictionary = categorical.build_feature_dictionary(
        records_df.filter("line_id % 3 > 0")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        partition_sizes = Counter(
            collect_tuples(
                categorical.look_up_features(records_df, dictionary).selectExpr(
                    "spark_partition_id()"
                )
            )
        )
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def assert_converged(weights_df, ads: SparseAdMatrix) -> np.ndarray:
    weights_by_bucket = dict(collect_tuples(weights_df))
    weights = np.array([weights_by_bucket.get(bucket, 0.0) for bucket in ads.columns])
    assert weights_by_bucket.keys() == ads.named(weights).keys()
    objective = (
        ads.losses(ads.probabilities(weights))[ads.train].mean()
        + 0.0005 * weights @ weights
    )
    # The objective is strongly convex, so the gradient norm gives an upper bound on the optimality gap.
    gap_bound = np.sum(ads.gradient(weights, 0.001) ** 2) / (2 * 0.001)
    assert objective <= 1.001 * (objective - gap_bound)
    return weights


def test_converged_fit_is_near_optimal(spark, some_data):
    assert_converged(
        clicks.hashed_converged_fit(spark, some_data), SparseAdMatrix(some_data, hashed)
    )


@pytest.mark.parametrize(
    ("buckets", "limits"), [(2**15, {}), (2**15, {BROADCAST_BYTES.key: 0}), (2**24, {})]
)
def test_converged_fit_and_losses_across_bucket_counts_and_broadcast_limits(
    spark, odd_data, tmp_path, buckets, limits
):
    with session_settings(spark, limits):
        tables = clicks.converge_hashed_model(
            spark, f"{odd_data}/ad_lines.parquet", str(tmp_path), buckets=buckets
        )
    ads = SparseAdMatrix(odd_data, lambda fields: hashed(fields, buckets))
    model_losses = ads.losses(
        ads.probabilities(assert_converged(tables["hashed_weights"], ads))
    )
    baseline_losses = ads.losses(ads.labels[ads.train].mean())
    split_masks = {name: ads.splits == name for name in ads.splits}
    expected = [
        (name, mask.sum(), model_losses[mask].mean(), baseline_losses[mask].mean())
        for name, mask in split_masks.items()
    ]
    assert_rows_equal(tables["hashed_losses"], expected)


def test_fit_converges_on_identical_records(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, ad_lines=["0,a,b"] * 9)
    assert_converged(
        clicks.hashed_converged_fit(spark, data_dir), SparseAdMatrix(data_dir, hashed)
    )


def test_empty_input(spark, no_data):
    assert [
        row[3:] for row in collect_tuples(clicks.hashed_grid_search(spark, no_data))
    ] == [(None, False)] * 4
    assert [
        row[3]
        for row in collect_tuples(clicks.hashed_step_penalty_sweep(spark, no_data))
    ] == [None] * 36
    assert collect_tuples(clicks.onehot_logistic_fit(spark, no_data)) == [
        (*INTERCEPT_KEY, 1.0)
    ]
    assert collect_tuples(clicks.hashed_converged_fit(spark, no_data)) == [(-1, 0.0)]
    assert clicks.click_rate_prediction(spark, no_data).count() == 0


@pytest.mark.parametrize("buckets", [1, 100, 1_000_003, 2**31 - 1])
def test_feature_hashing_supports_any_bucket_count(spark, odd_data, buckets):
    expected = []
    for line_id, label, fields in collect_tuples(
        run_sql(odd_data, ingest_sql.TYPED_ADS)
    ):
        expected.append(
            (
                line_id,
                label,
                *map(list, zip(*sorted(Counter(hashed(fields, buckets)[1:]).items()))),
            )
        )
    assert_rows_equal(clicks.hash_features(spark, odd_data, buckets), expected)


def test_dictionary_and_strict_encoding(spark):
    schema = "line_id bigint, fields array<string>"
    animals = [
        (1, ["mouse", "black"]),
        (2, ["cat", "tabby", "mouse"]),
        (3, ["bear", "black", "salmon"]),
    ]
    known_df = create_df_from_rows(spark, animals, schema)
    unseen_df = create_df_from_rows(spark, [(4, ["dog"])], schema)
    dictionary = categorical.build_feature_dictionary(known_df)
    encoded_df = categorical.encode(known_df, dictionary, strict=True)
    assert_rows_equal(
        encoded_df, [(1, [2, 3], 0), (2, [1, 4, 5], 0), (3, [0, 3, 6], 0)]
    )
    assert_rows_equal(categorical.encode(unseen_df, dictionary), [(4, [], 1)])
    with pytest.raises(SparkRuntimeException, match="not in the dictionary: dog"):
        categorical.encode(unseen_df, dictionary, strict=True).collect()


def test_known_hash_buckets(spark):
    examples = [
        (["mouse", "black"], 4, [2, 3]),
        (["bear", "black", "salmon"], 100, [5, 14, 72]),
    ]
    for fields, buckets, expected in examples:
        record_df = create_df_from_rows(spark, [(fields,)], "fields array<string>")
        assert_rows_equal(
            categorical.hash_features(record_df, buckets),
            [(expected, [1] * len(fields))],
        )


def compute_expected_hash_size_results(
    data_dir: str, sizes: list[int], params: GradientDescent
) -> list[tuple]:
    records = collect_tuples(run_sql(data_dir, ingest_sql.TYPED_ADS))
    train_fields = [
        fields
        for line_id, _, fields in records
        if get_expected_split(line_id) == "train"
    ]
    feature_strings = {
        f"{value}{field}"
        for fields in train_fields
        for field, value in enumerate(fields)
    }
    rows = []
    for size in sizes:
        bucket_loads = Counter(
            int.from_bytes(hashlib.md5(text.encode()).digest()) % size
            for text in feature_strings
        ).values()
        loss = SparseAdMatrix(data_dir, partial(hashed, buckets=size)).validation_loss(
            params
        )
        rows.append(
            (
                size,
                len(feature_strings),
                len(bucket_loads),
                sum(load for load in bucket_loads if load > 1),
                loss,
            )
        )
    return [
        (*row, row is min(rows, key=lambda row: (round(row[-1], 9), row[0])))
        for row in rows
    ]


def test_hash_size_search_reports_collisions_and_loss(spark, some_data, tmp_path):
    sizes = [2**31 - 1, 7, 1024, 2**25]
    params = GradientDescent(3.0, 1e-3, 4)
    tables = clicks.tune_hash_size(
        spark, f"{some_data}/ad_lines.parquet", str(tmp_path), sizes, params
    )
    expected = compute_expected_hash_size_results(some_data, sizes, params)
    assert_rows_equal(tables["hash_sizes"], expected)
    best_size = next(row[0] for row in expected if row[-1])
    assert collect_tuples(tables["model_card"]) == [("click", best_size, True)]
    ads = SparseAdMatrix(some_data, partial(hashed, buckets=best_size))
    assert_rows_equal(tables["hashed_weights"], ads.named(ads.descend(params)).items())


def test_hash_size_search_with_weights_too_large_to_broadcast(
    spark, odd_data, as_if_large, tmp_path
):
    options = [
        "--ads",
        f"{odd_data}/ad_lines.parquet",
        "--output",
        str(tmp_path),
        "--iterations",
        "2",
    ]
    cli.main(["tune-hash-size", *options, "--sizes", "5", str(2**25)])
    expected = compute_expected_hash_size_results(
        odd_data, [5, 2**25], GradientDescent(10.0, 1e-6, 2)
    )
    assert_rows_equal(read_table(spark, str(tmp_path), "hash_sizes"), expected)


def test_hash_size_search_selects_no_size_for_empty_input(spark, no_data):
    assert_rows_equal(
        clicks.hash_size_search(spark, no_data),
        [(size, 0, 0, 0, None, False) for size in clicks.HASH_SIZES],
    )


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory) -> str:
    """Write synthetic high-cardinality ads in which nearly every value is a distinct feature."""
    lines = [
        ",".join([str(k % 2), str(k % 6), *(f"v{k}x{field}" for field in range(60))])
        for k in range(700)
    ]
    return write_data_dir(tmp_path_factory.mktemp("wide"), ad_lines=lines)


def test_long_hash_size_search_does_not_collect_gradients_to_driver(
    spark, wide_data, tmp_path
):
    sizes = [7, 2**16]
    params = GradientDescent(1.0, 1e-3, 45)
    with session_settings(spark, {BROADCAST_BYTES.key: 2**20}), recorded_work(
        spark
    ) as metrics:
        tables = clicks.tune_hash_size(
            spark, f"{wide_data}/ad_lines.parquet", str(tmp_path), sizes, params
        )
    expected = compute_expected_hash_size_results(wide_data, sizes, params)
    assert_rows_equal(tables["hash_sizes"], expected)
    assert metrics.result_bytes < 8 * expected[-1][2] * params.iterations / 3
