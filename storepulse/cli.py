"""Command-line interface. Each job and query is a subcommand whose options come from its function signature."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame

from storepulse.jobs import daily_close, ingest, merges
from storepulse.operators.windows import Windows
from storepulse.queries.catalog import discover_queries
from storepulse.session import build_session
from storepulse.sources.sinks import print_rows
from storepulse.streaming import (
    ads,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    topics,
    traffic,
)
from storepulse.streaming.job import RunOptions

Command = Callable[..., DataFrame]

JOBS: dict[str, Command] = {
    "ingest-log": ingest.ingest_log,
    "validate-delivery": ingest.validate_delivery,
    "publish-behavior": topics.publish_behavior,
    "ingest-topic": topics.ingest_topic,
    "audit-topic": topics.audit_topic,
    "hot-items": items.hot_items,
    "hot-items-changelog": items.hot_items_changelog,
    "hot-items-from-topic": items.hot_items_from_topic,
    "tail-hot-items": items.tail_hot_items,
    "hot-pages": pages.hot_pages,
    "page-views": traffic.page_views,
    "unique-visitors": traffic.unique_visitors,
    "bitmap-visitors": traffic.bitmap_visitors,
    "traffic-dashboard": traffic.traffic_dashboard,
    "category-visitors": traffic.category_visitors,
    "user-sessions": traffic.user_sessions,
    "deduplicate-behavior": traffic.deduplicate_behavior,
    "promotions-by-channel": marketing.promotions_by_channel,
    "promotion-totals": marketing.promotion_totals,
    "clicks-by-province": ads.clicks_by_province,
    "click-blacklist": ads.click_blacklist,
    "login-failure-pairs": logins.login_failure_pairs,
    "login-failure-runs": logins.login_failure_runs,
    "order-timeouts": orders.order_timeouts,
    "order-patterns": orders.order_patterns,
    "order-alerts": orders.order_alerts,
    "match-arrivals": payments.match_arrivals,
    "reconcile-payments": payments.reconcile_payments,
    "join-payments": payments.join_payments,
    "close-days": daily_close.close_days,
    "merge-traffic": merges.merge_traffic,
    "restate-hot-items": merges.restate_hot_items,
    "merge-order-status": merges.merge_order_status,
    "reconcile-delivery": merges.reconcile_delivery,
}

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job or query."""
    parsed_args = vars(build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("storepulse").setLevel(logging.INFO)

    command = parsed_args["function"]
    result = command(
        build_session(f"storepulse {command.__name__}"),
        **get_command_kwargs(command, parsed_args),
    )
    if parsed_args["save"]:
        result.write.parquet(parsed_args["save"])
    if parsed_args["show"]:
        print_rows(result, command.__name__, parsed_args["show"])


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``<job> [options]`` and ``query <name> [options]``."""
    parser = argparse.ArgumentParser(
        prog="storepulse", description="Event analytics for a web shop on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command_options(
            subparsers.add_parser(name, **_get_help_kwargs(job)), job, rows_shown=0
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of stored tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_queries().items():
        _add_command_options(
            query_subparsers.add_parser(name, **_get_help_kwargs(query)),
            query,
            rows_shown=20,
        )
    return parser


def get_command_kwargs(command: Command, parsed_args: dict[str, Any]) -> dict[str, Any]:
    """Build a command's keyword arguments from the parsed options."""

    def resolve_value(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is Windows:
            return Windows(parsed_args["window"], parsed_args["slide"])
        if parameter.annotation is RunOptions:
            return RunOptions(
                **{field.name: parsed_args[field.name] for field in fields(RunOptions)}
            )
        if parameter.annotation == dict[str, str] | None:
            return dict(parsed_args[parameter.name] or ())
        return parsed_args[parameter.name]

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_cli_parameters(command)
    }


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``3s``, ``5m``, ``1h`` or ``2d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"expected a number followed by one of {', '.join(_DURATION_UNITS)}, not {text!r}"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` setting."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _add_command_options(
    parser: argparse.ArgumentParser, command: Command, rows_shown: int
) -> None:
    parser.set_defaults(function=command)
    for parameter in _get_cli_parameters(command):
        if parameter.annotation is Windows:
            _add_option(parser, "window", timedelta, parameter.default.size)
            _add_option(parser, "slide", timedelta, parameter.default.slide)
        elif parameter.annotation is RunOptions:
            for field in fields(RunOptions):
                _add_option(
                    parser,
                    field.name,
                    field.type,
                    getattr(parameter.default, field.name),
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=rows_shown,
        help="print this many result rows",
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    option_type = next(
        arg_type
        for arg_type in get_args(annotation) or [annotation]
        if arg_type is not NoneType
    )
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, type=option_type, required=True)
    elif option_type == dict[str, str]:
        parser.add_argument(
            flag, type=setting, nargs="+", action="extend", metavar="NAME=VALUE"
        )
    elif option_type is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
    else:
        converter = duration if option_type is timedelta else option_type
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _get_cli_parameters(command: Command) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]


def _get_help_kwargs(command: Command) -> dict[str, str]:
    text = inspect.getdoc(command).replace("``", "'")
    return {"help": text.splitlines()[0].replace("%", "%%"), "description": text}
