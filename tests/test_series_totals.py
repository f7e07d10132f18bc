"""Test daily totals packed by country against a standard Spark aggregation."""

from datetime import date, timedelta
from random import Random

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from gridgap.forecasting.series import (
    aggregate_country_totals,
    build_demand_series,
    mean_temperature,
    merge_totals,
    get_series_metadata,
)
from tests.support import create_df, to_sorted_rows


def test_series_and_country_names_are_independent_of_input_batching(spark, configure):
    rng = Random(3)
    rows = [
        {
            "id": n,
            "country_code": rng.choice(["A", "B", None]),
            "country_name": f"Name {n}",
            "date": rng.choice(
                [None, *(date(1969, 12, 25) + timedelta(day) for day in range(15))]
            ),
            "max_temp_c": rng.choice([None, 11.5, 20, 33.1]),
        }
        for n in rng.sample(range(400), 400)
    ]
    climate_df = create_df(spark, "raw_climate", rows)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    totals = (
        aggregate_country_totals(climate_df, rows_per_part=20)
        .withColumn("usual_temp", mean_temperature(climate_df))
        .toArrow()
    )
    expected_series = to_sorted_rows(
        build_demand_series(climate_df).withColumn("date", F.unix_date("date"))
    )
    for code, name in to_sorted_rows(
        get_series_metadata(climate_df), "country_code", "country_name"
    ):
        country_totals = totals.filter(
            pc.field("country_code") == code
            if code
            else pc.field("country_code").is_null()
        )
        earliest_row, days, demand_index = merge_totals(
            iter(country_totals.to_batches(max_chunksize=2))
        )
        assert earliest_row["country_name"].to_pylist() == [name]
        assert dict(zip(days, demand_index)) == pytest.approx(
            {
                day: value
                for series_code, day, value in expected_series
                if series_code == code
            }
        )
