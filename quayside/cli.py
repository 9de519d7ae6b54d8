"""Run the steps defined in a TOML settings file. A failed step aborts the run with a non-zero exit status."""

import argparse
import logging
import os
import re
import tomllib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.files import read_text
from quayside.plans import (
    database_loads,
    deletions,
    delivered_tables,
    exports,
    extracts,
    file_loads,
    geocoding,
    layer_loads,
    maintenance,
    mirrors,
    notices,
    portal_loads,
    promotion,
    reconciled_loads,
    refresh,
    reports,
    run_log,
    transfers,
    validation,
)
from quayside.session import build_session
from quayside.settings import ArgumentBuilder, check_settings
from quayside.streaming import loads, monitor, once

log = logging.getLogger(__name__)

TASKS = (
    database_loads.stage,
    database_loads.load_tables,
    database_loads.load_in_ranges,
    database_loads.load_query,
    database_loads.load_reencoded,
    database_loads.load_with_day_numbers,
    portal_loads.load_ckan,
    portal_loads.load_socrata,
    portal_loads.load_service,
    portal_loads.load_portal_query,
    portal_loads.load_continued_results,
    layer_loads.load_layers,
    layer_loads.load_live_layer,
    layer_loads.sync_layers,
    file_loads.load_file,
    file_loads.load_csv,
    file_loads.load_large_csv,
    file_loads.load_split_csv,
    file_loads.load_sheets,
    file_loads.load_typed_sheets,
    file_loads.load_geojson,
    file_loads.load_split_geojson,
    file_loads.promote_valid_csv,
    delivered_tables.load_each_file,
    delivered_tables.stage_delivered,
    reconciled_loads.load_reconciled,
    validation.fix_dates,
    validation.write_contract,
    validation.validate,
    validation.stage_validated,
    validation.require_values,
    reports.report_columns,
    reports.report_changes,
    reports.report_preview,
    promotion.promote_overwrite,
    promotion.promote_append,
    promotion.promote_replace,
    run_log.promote_loads,
    refresh.refresh,
    maintenance.load_overdue,
    deletions.sweep_deletions,
    maintenance.compact,
    maintenance.sort_by_key,
    transfers.copy_tables,
    transfers.copy_together,
    transfers.transfer_tables,
    transfers.migrate_tables,
    transfers.export_to_database,
    mirrors.verify_copy,
    mirrors.mirror_table,
    mirrors.mirror_to_database,
    exports.export_csv,
    exports.export_to_folder,
    exports.export_points,
    exports.export_boundaries,
    extracts.publish_extract,
    extracts.extend_extract,
    geocoding.geocode_addresses,
    geocoding.geocode_changes,
    geocoding.geocode_misses,
    geocoding.deliver_map,
    geocoding.report_failures,
    geocoding.report_suggestions,
    geocoding.report_coverage,
    geocoding.report_regions,
    notices.queue_digests,
    loads.append_stream,
    loads.upsert_stream,
    loads.table_stream,
    loads.version_stream,
    loads.csv_stream,
    loads.feature_stream,
    once.extract_stream,
    once.geocode_stream,
    once.notice_stream,
    monitor.monitor_stream,
)


def _environment_value(placeholder: re.Match) -> str:
    if placeholder[1] not in os.environ:
        raise ValueError(
            f"The settings use the environment variable {placeholder[1]}, which is not set"
        )
    return os.environ[placeholder[1]]


def with_environment(value: object) -> object:
    """Recursively expand ${NAME} environment variables in string values, so secrets stay out of settings files."""
    if isinstance(value, dict):
        return {key: with_environment(item) for key, item in value.items()}
    if isinstance(value, list):
        return list(map(with_environment, value))
    return (
        re.sub(r"\$\{(\w+)\}", _environment_value, value)
        if isinstance(value, str)
        else value
    )


def validate_steps(
    settings: Mapping, names: Sequence[str] = ()
) -> list[tuple[str, Callable, dict]]:
    """Validate the named steps (default: all, in file order) and return (name, task, step settings) for each."""
    tasks_by_name = {task.__name__: task for task in TASKS}
    validated_steps = []
    for name in names or settings["steps"]:
        step_settings = dict(settings["steps"].get(name, {}))
        if (task := tasks_by_name.get(step_settings.pop("task", None))) is None:
            raise ValueError(
                f"There is no step {name!r} with one of the tasks {sorted(tasks_by_name)}"
            )
        check_settings(task, step_settings, settings)
        validated_steps.append((name, task, step_settings))
    return validated_steps


def run_steps(
    spark: SparkSession, settings: Mapping, names: Sequence[str] = ()
) -> None:
    """Validate all selected steps, then run them. Arguments missing from a step fall back to top-level settings."""
    argument_builder = ArgumentBuilder(spark, settings)
    for name, task, step_settings in validate_steps(settings, names):
        log.info("Step %s: %s", name, task.__name__)
        result = task(**argument_builder.for_call(task, step_settings))
        if isinstance(result, StreamingQuery):
            result.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run or validate the requested steps."""
    task_help = "\n".join(
        f"  {task.__name__:22} {task.__doc__.splitlines()[0]}" for task in TASKS
    )
    parser = argparse.ArgumentParser(
        "quayside",
        description=__doc__,
        epilog=f"tasks:\n{task_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("settings", help="path of the TOML file")
    parser.add_argument("steps", nargs="*", help="steps to run; all by default")
    parser.add_argument(
        "--check",
        action="store_true",
        help="only check the names of the settings; start nothing",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    settings = with_environment(tomllib.loads(read_text(args.settings)))
    if args.check:
        log.info("%d steps are in order", len(validate_steps(settings, args.steps)))
    else:
        run_steps(build_session(settings=settings.get("spark")), settings, args.steps)
