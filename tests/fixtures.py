"""Small inputs: one day of a made-up estate whose figures can be worked out by hand, and helpers to vary it."""

from __future__ import annotations

import datetime as dt

from energy_ledger.plans.carbon import ReportInputs
from energy_ledger.sources.tables import SCHEMAS

DAY = dt.date(2025, 2, 11)
FEBRUARY = dt.date(2025, 2, 1)
JANUARY = dt.date(2025, 1, 1)


def at(hour, minute):
    return dt.datetime(DAY.year, DAY.month, DAY.day, hour, minute, tzinfo=dt.timezone.utc)


# The switch's reading was written twice.
READINGS = [
    (at(0, 10), "oslo-a1", 420.0, 500.0, 810.0, 20.0),
    (at(13, 30), "oslo-a1", 460.0, 700.0, 890.0, 20.0),
    (at(0, 10), "oslo-a2", 310.0, 400.0, 480.0, 20.0),
    (at(8, 50), "oslo-a2", 300.0, 350.0, 470.0, 20.0),
    (at(21, 30), "oslo-a2", 330.0, 450.0, 490.0, 20.0),
    (at(2, 0), "oslo-s2", 180.0, 190.0, 240.0, 15.0),
    (at(2, 15), "oslo-s2", 180.0, 210.0, 240.0, 15.0),
    (at(17, 0), "faro-n1", 95.0, 100.0, 110.0, 30.0),
    (at(17, 0), "faro-n1", 95.0, 100.0, 110.0, 30.0),
]

# Rated watts per type: north 2000 compute and 2000 storage, coast 750 compute and 250 network.
SERVERS = [
    (DAY, "blue", "oslo-a1", "compute", "north", "Norway", 900.0),
    (DAY, "blue", "oslo-a2", "compute", "north", "Norway", 500.0),
    (DAY, None, "oslo-b1", "compute", "north", "Norway", 600.0),
    (DAY, None, "oslo-s1", "storage", "north", "Norway", 1500.0),
    (DAY, None, "oslo-s2", "storage", "north", "Norway", 500.0),
    (DAY, "green", "faro-a1", "compute", "coast", "Portugal", 750.0),
    (DAY, None, "faro-n1", "network", "coast", "Portugal", 250.0),
]

# oslo-a2 has only an outdated row.
UTILISATION = [
    (JANUARY, "oslo-a2", 44.0), (FEBRUARY, "oslo-b1", 50.0), (FEBRUARY, "oslo-s1", 3.0), (FEBRUARY, "faro-a1", 60.0),
    (FEBRUARY, "web", 2.0), (FEBRUARY, "search", 99.0), (FEBRUARY, "batch", 97.0), (FEBRUARY, "mail", 80.0),
]

# Cores times power factor: web 3, search 1, batch 2.
VMS = [
    (DAY, "oslo-a1", "web", 10.0), (DAY, "oslo-a1", "search", 1.0), (DAY, "oslo-a2", "batch", 2.0),
    (DAY, "faro-a1", "mail", 2.0),
]

FACTORS = [("Norway", 0.03, 0.5), ("Portugal", 0.2, 0.25)]

METERS = [(DAY, "north", 0.08, 0.12), (DAY, "coast", 0.02, 0.03)]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def worked_inputs(spark, readings=READINGS, servers=SERVERS, utilisation=UTILISATION,
                  vms=VMS, meters=METERS, factors=FACTORS) -> ReportInputs:
    return ReportInputs(
        readings=frame(spark, "power_readings", readings),
        servers=frame(spark, "server_inventory", servers),
        utilisation=frame(spark, "cpu_utilisation", utilisation),
        vms=frame(spark, "vm_inventory", vms),
        dc_meters=frame(spark, "dc_meters", meters),
        factors=frame(spark, "emission_factors", factors),
    )
