"""Tests for SQL routines, HTTP, JDBC and the CLI. No test opens a network connection; URLs are placeholders."""

import io
import urllib.error
import urllib.request

import pytest

from stockwright import cli
from stockwright.plans import reports, responses, routines, summaries
from stockwright.sources.http import FetchConfig, http_get
from stockwright.sources.jdbc import URL_CONF_KEY, Database
from tests.shop import SHOP_TABLES
from tests.support import collect_rows, settings, table


def test_sql_routines_match_job_output(spark, awkward_dir, store_dir):
    date_range = {"start": "2022-01-15", "end": "2024-12-31"}
    bounds_sql = "TIMESTAMP_NTZ '2022-01-15', DATE '2024-12-31'"
    summaries.category_summaries(spark, awkward_dir, store_dir)
    analysis_df = routines.sql_reports(
        spark,
        awkward_dir,
        store_dir,
        query=f"SELECT * FROM sales_analysis({bounds_sql})",
    )
    assert collect_rows(analysis_df) == collect_rows(
        reports.sales_analysis(spark, awkward_dir, **date_range)
    )

    for category_id, category_arg in ((None, ""), (2, ", category => 2")):
        options = {"period_type": "DAILY", "category_id": category_id, **date_range}
        chart_rows = summaries.sales_chart_data(
            spark, awkward_dir, store_dir, **options
        ).collect()
        assert (
            chart_rows
            and spark.sql(
                f"SELECT * FROM sales_chart_data('DAILY', {bounds_sql}{category_arg})"
            ).collect()
            == chart_rows
        )


def test_api_requests_are_retried_and_responses_saved_and_loaded(
    spark, export, store_dir
):
    requested_urls = set()

    def fake_transport(url, timeout):
        is_first_attempt = url not in requested_urls
        requested_urls.add(url)
        if url.endswith("silent"):
            raise TimeoutError("timed out")
        if url.endswith("gone"):
            return 404 if is_first_attempt else 200, b"[]"
        return (503, b"") if is_first_attempt else (200, b'[{"company_name": "Acme"}]')

    urls = [
        f"https://partner.example/{name}" for name in ("busy", "gone", "silent", "busy")
    ]
    delivery_rows = [
        (delivery_id, "api", url, "customers") for delivery_id, url in enumerate(urls)
    ]
    data_dir = export(
        deliveries=table("delivery_id channel source_name data_type", *delivery_rows)
    )
    fetched_df = responses.api_fetch(
        spark, data_dir, store_dir, FetchConfig(fake_transport, first_pause=0)
    )
    assert collect_rows(fetched_df, "url", "http_status", "error") == [
        (urls[0], 200, None),
        (urls[1], 404, None),
        (urls[2], None, "TimeoutError: timed out"),
    ]
    loaded_df = responses.api_payload_load(spark, data_dir, store_dir)
    assert collect_rows(loaded_df, "outcome", "record_name") == [("LOADED", "Acme")]


def test_http_get_returns_error_responses_and_rejects_non_http_schemes(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://partner.example/products", 1) == (429, b"slow down")
    with pytest.raises(ValueError):
        http_get("file:///etc/hostname", 1)


def test_jdbc_append_deduplicates_within_and_across_writes(spark):
    with settings(spark, {URL_CONF_KEY: Database.embedded(spark).url}):
        database = Database.from_settings(spark)
    for first_id in (0, 2):
        df = spark.range(first_id, first_id + 3).selectExpr(
            "id", "concat('name ', id, ' ') AS name"
        )
        database.append_missing("names", df.union(df), ["id"], "name VARCHAR(20)")
    assert collect_rows(database.read("names", "id")) == [
        (index, f"name {index} ") for index in range(5)
    ]


def test_cli_passes_typed_options_and_writes_output(
    spark, export, store_dir, tmp_path, capsys
):
    path_args = ["--data-dir", export(**SHOP_TABLES), "--store-dir", store_dir]
    cli.main(
        [
            "monthly_summary",
            *path_args,
            "--year",
            "2024",
            "--month",
            "2",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "out")), "total_revenue") == [
        (89,)
    ]
    cli.main(["sales_chart_data", *path_args, "--end", "2024-03-01"])
    assert "Loose" in capsys.readouterr().out


def test_cli_requires_date_options_without_defaults(capsys):
    with pytest.raises(SystemExit):
        cli.main(["backfill_summaries", "--data-dir", "anywhere"])
    assert "--start, --end" in capsys.readouterr().err


def test_sales_analysis_routine_scans_only_preaggregated_sales(spark, export):
    report_df = routines.sql_reports(
        spark, export(**SHOP_TABLES), query="SELECT * FROM sales_analysis(:start, :end)"
    )
    assert report_df.count() == 5 and all(
        "/sales_by_instant/" in path for path in report_df.inputFiles()
    )
