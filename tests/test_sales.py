from tallyline.plans.sales import sales_csv_rejects, top_publisher_yearly_sales
from tallyline.sources.tables import CHART_CSV_LINES, TITLE_SALES
from tests.support import make_df, read_table, collect_sorted_rows


def records(spark, *rows):
    columns = ["publisher", "release_year", "eu_sales", "global_sales"]
    return make_df(spark, TITLE_SALES, [dict(zip(columns, row)) for row in rows])


def test_year_range_is_inclusive_and_configurable(spark, tmp_path):
    rows = [
        ("A", 2009, 2, 4),
        ("A", 2000, 1, 2),
        ("B", 2005, 2.5, 9),
        ("B", 2010, 9, 9),
        ("B", "N/A", 9, 9),
    ]
    lines = [
        f"1,T,P,{year},G,{publisher},0,{eu},0,0,{total}"
        for publisher, year, eu, total in rows
    ]
    (tmp_path / "chart.csv").write_text("\n".join(["header", *lines]))
    assert top_publisher_yearly_sales(spark, tmp_path).collect() == [
        ("A", 2000, 1.0, 2.0),
        ("A", 2009, 2.0, 4.0),
    ]
    assert top_publisher_yearly_sales(spark, tmp_path, 2006, 2010).collect() == [
        ("B", 2010, 9.0, 9.0)
    ]
    assert top_publisher_yearly_sales(spark, tmp_path, 1980, 1989).collect() == []


def test_every_record_is_accepted_or_quarantined_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path
):
    outputs = []
    for _ in range(2):
        sales_csv_rejects(spark, awkward_dir, str(tmp_path))
        outputs.append(
            [
                collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))
                for name in ("accepted", "quarantine")
            ]
        )
    accepted, quarantined = outputs[0]
    assert outputs[1] == outputs[0]
    data_lines = [
        line["line_text"]
        for line in read_table(awkward_dir, CHART_CSV_LINES)
        if line["line_no"] > 1
    ]
    assert len(accepted) + len(quarantined) == len(
        [text for text in data_lines if text.strip()]
    )
    assert accepted and all(
        None not in (*record[:3], *record[4:]) for record in accepted
    )
