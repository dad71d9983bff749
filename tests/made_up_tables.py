"""Small made-up hit and alert tables shared by the streaming and sink-job tests.

Three days of hits, some landing days late, with repeated deliveries, and
alerts for those days including one that no hit matches.  All values are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from pushlens.sources import ALERTS_SCHEMA, HITS_SCHEMA

DAYS = [dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 5, 3)]
TEXTS = ["\U0001F3C8 Big win!", "Trade news", "Final score\n"]
APPS = ["scoreline_app_ios", "scoreline_app_android", "fantasy_app_ios", "scoreline_app_IOS"]


def made_up_hits(spark):
    rows = []
    for i in range(240):
        day = DAYS[i % 3]
        late_days = 4 if i % 17 == 0 else 0
        loaded = dt.datetime.combine(day, dt.time(3)) + dt.timedelta(days=1 + late_days, minutes=i)
        events = [Row(id="251", value=None), Row(id="722", value=str(i % 50))] if i % 4 == 0 else None
        rows.append((i, day, dt.datetime.combine(day, dt.time(12)), f"v{i % 23}", f"s{i % 41}", 1,
                     "scorelineglobal", 0 if i % 3 else 10, None, None, "usa", None, APPS[i % 4], None,
                     "push|nfl|a|b|c" if i % 5 else None, TEXTS[i % 3], events, loaded))
    rows += rows[:12]  # repeated deliveries of the same hits
    return spark.createDataFrame(rows, HITS_SCHEMA)


def made_up_alerts(spark):
    rows = [(d, "12:00", 18, t, p, "news,nfl", "all", 10 + j, 1000, 1.0 + j)
            for d in DAYS for j, t in enumerate(TEXTS) for p in ("iOS", "ANDROID")]
    rows.append((DAYS[0], "9:5", 18, "Nobody opened this", "iOS", "news", "fans", 1, 10, 10.0))
    return spark.createDataFrame(rows, ALERTS_SCHEMA)
