"""Resends told while the stream runs equal comparing all records, for any split into micro-batches."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from hotgrid.operators.flagging import flagged_cells
from hotgrid.plans import inputs, live

DAY = timedelta(days=1)


def resends_of(rows):
    """``rows`` are ``(payload, time, partition, offset, cell)``; what follows one of the same payload within a day."""
    sent = defaultdict(list)
    for payload, *record in rows:
        sent[payload].append(tuple(record))
    want = []
    for records in sent.values():
        records.sort()
        want += [later for earlier, later in zip(records, records[1:]) if later[0] - earlier[0] <= DAY]
    return sorted((partition, offset, time, cell) for time, partition, offset, cell in want)


def flagged_payloads(spark, folder, records):
    return [tuple(r) for r in flagged_cells(records, inputs.matcher(spark, folder), carry=("payload", "broker_ts")).select("payload", "broker_ts", "topic_partition", "record_offset", "cell").collect()]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_resends_of_a_topic(spark, data_root, name):
    folder = os.path.join(data_root, name)
    got = sorted(map(tuple, live.live_resends(spark, folder).collect()))
    assert got == resends_of(flagged_payloads(spark, folder, inputs.records(spark, folder)))
