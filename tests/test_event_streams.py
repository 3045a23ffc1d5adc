"""Feed volume and purchase clicks as streams, with restarts, late rows and borders. All events are made up for the tests."""

import json
from datetime import datetime, timedelta

from tessera.streaming import purchase_clicks

START = datetime(2020, 3, 8, 1, 30)


def deliver(folder, name, rows):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("".join(json.dumps(r) + "\n" for r in rows))


def at(hours):
    return (START + timedelta(hours=hours)).isoformat()


def event(number, kind, hours, user=1):
    return {"event_id": number, "event_type": kind, "ts": at(hours), "user_id": user, "value": 1.0}


def test_purchases_meet_their_clicks_once(spark, tmp_path):
    inbox, table, checkpoint = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def run():
        purchase_clicks.start_purchase_click_stream(spark, str(inbox), table, checkpoint, state_partitions=2).awaitTermination()
        return sorted((r.purchase_id, r.click_id or 0) for r in purchase_clicks.purchase_clicks(spark, table).collect())

    deliver(inbox, "1.json", [event(1, "purchase", 24), event(2, "purchase", 24, user=2), event(3, "click", 24.01)])
    assert run() == []
    deliver(inbox, "2.json", [event(4, "click", 0), event(4, "click", 0), event(5, "click", -1e-9), event(6, "click", 24),
                              event(7, "Click", 20), event(8, "click", 20, user=None), event(1, "purchase", 24)])
    assert run() == [(1, 4), (1, 6)]
    deliver(inbox, "3.json", [event(9, "purchase", 300, user=3), event(10, "click", 300, user=4)])
    assert run() == [(1, 4), (1, 6), (2, 0)]  # too old for further clicks
    purchase_clicks.end_feed(spark, str(inbox))
    assert run() == [(1, 4), (1, 6), (2, 0), (9, 0)]
