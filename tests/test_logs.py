"""Test parsing, scanning and ingestion of text logs. All log lines, including malformed ones, are synthetic."""

import gzip
from collections import Counter
from itertools import product

import pytest

from storepulse.jobs.ingest import ingest_log, validate_delivery
from storepulse.operators.skew import MAX_BROADCAST_BYTES_CONF
from storepulse.sources.log_formats import ACCESS, LOGIN, MalformedLineError
from storepulse.sources.log_lines import scan_text_files
from tests.support import (
    START_S,
    make_df,
    get_physical_plan,
    collect_rows,
    session_settings,
    write_lines,
)

LOGIN_REASONS = {
    "1,a,fail,0": None,
    "+007,,,-0,extra": None,
    "-9223372036854775808,a,fail,4102444799": None,
    f"{'0' * 40}1,a,fail,1": None,
    None: "empty",
    "": "empty",
    " ": "too_few_fields",
    "x,a,fail": "too_few_fields",
    ",,,": "bad_id",
    " 1,a,fail,0": "bad_id",
    '"1",a,fail,0': "bad_id",
    "-,a,fail,0": "bad_id",
    "١,a,fail,0": "bad_id",
    "9223372036854775808,a,fail,x": "bad_id",
    "1,a,fail,-1": "bad_time",
    "1,a,fail,1.0": "bad_time",
    "1,a,fail,1e3": "bad_time",
    "1,a,fail,1\n": "bad_time",
    "1,a,fail,4102444800": "bad_time",
    "1,a,fail,9223372036854775807": "bad_time",
}

CLOCK_TIME_REASONS = {
    "29/02/2024:23:59:59": None,
    "01/01/1970:00:00:00": None,
    "29/02/2023:00:00:00": "bad_time",
    "00/01/2024:00:00:00": "bad_time",
    "1/01/2024:00:00:00": "bad_time",
    "01/Jan/2024:00:00:00": "bad_time",
    "01/01/2100:00:00:00": "bad_time",
    "01/01/2024:24:00:00": "bad_time",
    "01/01/2024:23:59:60": "bad_time",
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_assigns_rejection_reasons(spark, ansi):
    access_reasons = {
        f"192.0.2.1 - - {time} +0000 GET /": reason
        for time, reason in CLOCK_TIME_REASONS.items()
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for log_format, reasons in ((LOGIN, LOGIN_REASONS), (ACCESS, access_reasons)):
            parsed_df = log_format.parse(
                make_df(spark, "line string", [(line,) for line in reasons])
            )
            assert dict(parsed_df.select("line", "reason").collect()) == reasons


def test_prefilter_flags_all_malformed_lines(spark):
    dates = (
        f"{day:02}/{month:02}/{year}:00:00:00"
        for day, month, year in product(range(34), range(14), (2023, 2024))
    )
    access_lines = [
        f"192.0.2.1 - - {time} +0000 GET /" for time in (*CLOCK_TIME_REASONS, *dates)
    ]
    edge_cases = (
        f"{'9' * digits},a,fail,{START_S}{suffix}"
        for digits, suffix in product((0, 18, 19), ", \n0")
    )
    login_lines = [*LOGIN_REASONS, *edge_cases]
    for log_format, lines in ((ACCESS, access_lines), (LOGIN, login_lines)):
        unflagged_df = make_df(spark, "line string", [(line,) for line in lines]).where(
            ~log_format.is_unusual()
        )
        assert set(collect_rows(log_format.parse(unflagged_df), "reason")) == {(None,)}


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_line_numbering_is_independent_of_split_size(spark, tmp_path, split_bytes):
    files = {
        "a.log": [f"é {n % 7}" * (n % 3) for n in range(500)],
        "b.log": ["", "x" * 1000, ""],
        "c.log.gz": ["z"] * 9,
    }
    write_lines(tmp_path / "node 2" / "a.log", files["a.log"])
    write_lines(tmp_path / "node 1" / "b.log", files["b.log"])
    write_lines(tmp_path / "empty.log", [])
    (tmp_path / "c.log.gz").write_bytes(
        gzip.compress("\r\n".join(files["c.log.gz"]).encode())
    )

    lines = [
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], 1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        scanned_df = scan_text_files(spark, str(tmp_path)).drop("file_path")
        assert collect_rows(scanned_df) == Counter(
            (seq, *line) for seq, line in enumerate(lines)
        )


def test_scan_avoids_shuffle_when_split_metadata_exceeds_broadcast_limit(
    spark, tmp_path
):
    for file_no in range(12):
        write_lines(
            tmp_path / f"node-{file_no % 2}" / f"{file_no // 2}.log",
            [f"{file_no} {line}" for line in range(30)],
        )
    expected = collect_rows(scan_text_files(spark, str(tmp_path)))
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "64", MAX_BROADCAST_BYTES_CONF: "3000"},
    ):
        scanned_df = scan_text_files(spark, str(tmp_path))
        plan = get_physical_plan(scanned_df)
        assert plan.count("Exchange") == plan.count("BroadcastExchange") > 1
        assert collect_rows(scanned_df) == expected


def test_ingestion_is_idempotent(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "1.log",
        [f"1,,fail,{START_S}", "oops", f"2,a,success,{START_S + 86_400}"],
    )
    for _ in range(2):
        events_df = ingest_log(spark, f"{tmp_path}/in", f"{tmp_path}/out", "login")
        assert collect_rows(events_df) == Counter(
            [(0, 1, None, "fail", 0), (2, 2, "a", "success", 86_400)]
        )
        quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
        assert collect_rows(quarantine_df) == Counter(
            [(1, "login", "1.log", "oops", "too_few_fields")]
        )
    partitions = {path.name for path in (tmp_path / "out" / "events").glob("*=*")}
    assert partitions == {"event_date=2024-01-01", "event_date=2024-01-02"}


def test_strict_mode_fails_before_writing(spark, tmp_path):
    write_lines(tmp_path / "in" / "1.log", [f"t,card,{START_S}", "t,card,soon"])
    with pytest.raises(MalformedLineError, match="bad_time"):
        ingest_log(spark, f"{tmp_path}/in", f"{tmp_path}/out", "receipt", strict=True)
    assert not (tmp_path / "out").exists()


def test_local_timestamps_are_parsed_in_given_time_zone(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "1.log", ["192.0.2.1 - - 01/01/2024:09:00:03 +0000 GET /"]
    )
    events_df = ingest_log(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", "access", zone="Asia/Tokyo"
    )
    assert collect_rows(events_df, "ts") == Counter([(3,)])


def test_validate_delivery_reports_rejects_and_per_file_counts(spark, tmp_path):
    write_lines(tmp_path / "in" / "order" / "1.log", ["1,create,,5", "", "x,pay,t,6"])
    write_lines(tmp_path / "in" / "receipt" / "1.log", ["t,card,7"])
    write_lines(tmp_path / "in" / "heartbeat" / "1.log", ["alive"])
    rejected_df = validate_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_rows(rejected_df, "log_name", "reason") == Counter(
        [("order", "empty"), ("order", "bad_id")]
    )
    counts_df = spark.read.parquet(f"{tmp_path}/out/file-counts")
    assert collect_rows(counts_df) == Counter(
        [("order", "1.log", 1, 2), ("receipt", "1.log", 1, 0)]
    )
