"""Run a job from input paths to an output folder: ``python -m tallyforge <job> --help``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from pyspark.sql.streaming import StreamingQuery

from tallyforge.plans import (
    clicks,
    imaging,
    ingest,
    movies,
    products,
    scoring,
    songs,
    vectors,
    weblog,
)
from tallyforge.runtime import build_session
from tallyforge.streaming.clicks import follow_click_scores
from tallyforge.streaming.movies import follow_movie_stats
from tallyforge.streaming.products import follow_matches
from tallyforge.streaming.weblog import (
    follow_daily_hosts,
    follow_hourly_404,
    follow_requests,
)

JOBS: Sequence[Callable] = (
    weblog.report_traffic,
    songs.compare_year_models,
    clicks.compare_click_models,
    movies.recommend_to_newcomers,
    products.evaluate_matching,
    imaging.map_activity,
    weblog.sketch_hosts,
    songs.split_songs,
    songs.store_interaction_model,
    songs.score_songs,
    clicks.store_dictionary,
    clicks.store_onehot_model,
    clicks.tune_hashed_model,
    clicks.tune_hash_size,
    clicks.converge_hashed_model,
    clicks.score_by_onehot_model,
    clicks.score_by_hashed_model,
    movies.store_factors,
    movies.evaluate_factors,
    movies.predict_ratings,
    movies.recommend_to_everyone,
    movies.recommend_without_refit,
    products.index_catalogs,
    products.link_catalogs,
    products.merge_catalogs,
    products.learn_matcher,
    products.review_pairs,
    products.score_named_pairs,
    scoring.score_delivery,
    vectors.reduce_vectors,
    ingest.load_requests,
    ingest.load_songs,
    ingest.load_ads,
    ingest.load_ratings,
    ingest.load_movies,
    ingest.load_catalogs,
    ingest.load_gold_pairs,
    ingest.load_series,
    ingest.store_training_ratings,
    ingest.append_ratings,
    follow_requests,
    follow_daily_hosts,
    follow_hourly_404,
    follow_movie_stats,
    follow_click_scores,
    follow_matches,
)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """A job's parameters after the session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Offer a plain parameter as an option, and each field of a settings object. Grids are left to Python callers."""
    flag = f"--{name.replace('_', '-')}"
    kind = (typing.get_args(annotation) or [annotation])[0]
    if is_dataclass(default):
        for field in fields(default):
            _add_option(parser, field.name, field.type, getattr(default, field.name))
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True)
    elif kind is bool:
        parser.add_argument(flag, action="store_true")
    elif kind in (int, float, str):
        count = "+" if isinstance(default, tuple) else None
        parser.add_argument(
            flag, type=kind, nargs=count, default=default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyforge", description="Run a job from input paths to an output folder."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        text = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=text.splitlines()[0], description=text
        )
        command.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_option(
                command, parameter.name, parameter.annotation, parameter.default
            )
    return parser


def _build_job_kwargs(job: Callable, options: dict[str, object]) -> dict[str, object]:
    arguments = {}
    for parameter in _get_job_parameters(job):
        if is_dataclass(parameter.default):
            chosen = {
                field.name: options[field.name] for field in fields(parameter.default)
            }
            arguments[parameter.name] = replace(parameter.default, **chosen)
        elif parameter.name in options:
            arguments[parameter.name] = options[parameter.name]
    return arguments


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options["job"]
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    result = job(
        build_session(f"tallyforge {job.__name__}"), **_build_job_kwargs(job, options)
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(f"Wrote to {options['output']}: {', '.join(result) or 'nothing'}")
