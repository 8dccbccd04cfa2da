"""Test the CLI end to end."""

import json
from datetime import datetime

import pytest

from tests.builders import write_landing_file, build_postcode_message, write_captures
from verandah.cli import main


def test_list_prints_queries_with_descriptions(capsys):
    main(["list"])
    assert (
        "gold_average_price: Publish the average sale price" in capsys.readouterr().out
    )


def test_query_writes_result_and_refuses_to_overwrite(spark, samples, tmp_path):
    output_path = str(tmp_path / "audit")
    command = [
        "query",
        "row_count_audit",
        "--data",
        str(samples / "sf0.001"),
        "--output",
        output_path,
    ]
    main(command)
    assert spark.read.parquet(output_path).count() > 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_warehouse_pipeline_end_to_end(spark, tmp_path, capsys):
    def build_listing(url, **fields):
        return {"propertyDetailsUrl": url, "postcode": "3000"} | fields

    def to_json_line(payload):
        return json.dumps({"_raw-data": payload})

    def query_urls(table):
        capsys.readouterr()
        main(
            [
                "sql",
                f"SELECT sort_array(array_agg(property_details_url)) FROM {table}",
                *warehouse_args,
            ]
        )
        return capsys.readouterr().out

    fetched_at = datetime(2023, 5, 8, 6)
    census_body = json.dumps(build_postcode_message([("Victoria", "3000", 33)]))
    data_dir = write_captures(
        tmp_path,
        listing_responses=[
            (1, "Sydney", fetched_at, json.dumps([build_listing("u1", landArea=220)]))
        ],
        census_responses=[(2, "med_age_persons", fetched_at, census_body)],
    )
    landing_args = ["--landing", str(tmp_path / "landing"), "--payload", "_raw-data"]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    main(["daily", "--data", data_dir, *landing_args, *warehouse_args])
    assert spark.table("gold.property_details").first().median_age == 33
    main(["inspect", *landing_args])
    assert "landArea: long" in capsys.readouterr().out

    late_line = to_json_line(build_listing("u2", execution_time="2023-05-01T06:00:00"))
    write_landing_file(tmp_path, "landing/listings/late.jsonl", [late_line])
    main(["refresh", *landing_args, *warehouse_args])
    assert "[u1]" in query_urls("silver.sales_listings")
    main(["backfill", *warehouse_args, "--first", "2023-05-01", "--last", "2023-05-01"])
    main(["repair", *warehouse_args])

    new_line = to_json_line(build_listing("u3", execution_time="2023-04-03T06:00:00"))
    write_landing_file(
        tmp_path,
        "landing/listings/new.jsonl",
        [new_line, to_json_line(build_listing("no time"))],
    )
    main(
        [
            "stream",
            *landing_args,
            *warehouse_args,
            "--checkpoint",
            str(tmp_path / "checkpoint"),
        ]
    )
    spark.sql("DROP TABLE silver.sales_listings")
    assert "[u1, u2, u3]" in query_urls("silver.sales_listings")

    for command in (
        ["sync", "--data", data_dir],
        ["listings", *warehouse_args],
        ["census", *warehouse_args],
    ):
        main([*command, *landing_args])
    main(["gold", *warehouse_args])
    assert spark.table("gold.listing_count").first().listing_count == 3
