"""Late readings by hand-made landings."""

import datetime as dt

from energy_ledger.operators.lateness import late_readings


def test_a_reading_is_late_from_the_close_of_its_day(spark):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)
    rows = [(at(5), at(1, 9), "A"), (at(4, 23), at(1, 23), "A"), (at(5), at(1), "A"), (at(5), at(1), "A"), (at(2), at(2), None), (None, at(2), "a")]
    landings = spark.createDataFrame(rows, "landed_at timestamp, ts timestamp, servername string")
    found = {(r.period.day, r.servername): (r.readings, r.late, r.late_share) for r in late_readings(landings).collect()}
    assert found == {(1, "A"): (4, 3, 0.75), (2, None): (1, 0, 0.0), (2, "a"): (1, 0, 0.0)}
    assert sum(r.late for r in late_readings(landings, 4).collect()) == 0
