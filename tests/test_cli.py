import os

from wattlake import cli


def test_land_then_serve_from_the_command_line(spark, data_dir, scratch):
    zone, out = os.path.join(scratch, "zone"), os.path.join(scratch, "serving")
    tables = os.path.join(data_dir, "sf0.001")
    assert cli.main(["land", "--tables", tables, "--zone", zone]) == 0
    assert cli.main(["meter-minute", "--zone", zone, "--out", out, "--start", "2024-10-01",
                     "--end", "2024-10-03"]) == 0
    days = {str(r.date) for r in spark.read.parquet(out).select("date").distinct().collect()}
    assert {"2024-10-01", "2024-10-02", "2024-10-03"} <= days <= {"2024-09-30", "2024-10-01", "2024-10-02", "2024-10-03", "2024-10-04"}
