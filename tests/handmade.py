"""Small input tables for the tests. All ids, responses and corrupted bodies are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from earmark.schemas import AUDIO_FEATURES, TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
# Daylight saving time starts at 02:00 on this date in the test session's time zone, skipping an hour.
START_TIME = datetime(2024, 3, 10, 1, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_response_ids = count(1)


def rows_to_arrow(schema_ddl: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order, using a DDL schema such as ``id string, n int``."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema_ddl.split(", "))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_input_table(name: str, rows: list) -> pa.Table:
    return rows_to_arrow(TABLE_SCHEMAS[name], rows)


def write_tables(folder: Path, **rows: list) -> str:
    """Write all input tables as Parquet. Tables omitted from ``rows`` are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_input_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_response(
    kind: str,
    key: str,
    body,
    offset: int | None = None,
    second: float = 0,
    status: int | None = 200,
) -> dict:
    return {
        "response_id": next(_response_ids),
        "kind": kind,
        "request_key": key,
        "endpoint": f"{kind}/{key[:12]}",
        "page_offset": offset,
        "status": status,
        "fetched_at": at(second),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_listing(
    user_id: str,
    playlists: list,
    offset: int | None = 0,
    total: int | None = None,
    **kwargs,
) -> dict:
    items = [
        playlist and {"owner": {"id": "someone"}, "id": playlist}
        for playlist in playlists
    ]
    return make_response(
        "listing",
        user_id,
        {"items": items, "total": total or len(items)},
        offset,
        **kwargs,
    )


def make_page(
    playlist_id: str, ids: list, total: int | None, offset: int | None = 0, **kwargs
) -> dict:
    items = [
        {
            "added_at": "2023-12-31T16:10:00Z",
            "track": {"album": {"id": "album"}, "id": track},
        }
        for track in ids
    ]
    return make_response(
        "page", playlist_id, {"total": total, "items": items}, offset, **kwargs
    )


def make_track_lookup(
    popularity: list[tuple], key: str | None = None, **kwargs
) -> dict:
    elements = [{"id": track, "popularity": value} for track, value in popularity]
    return make_response(
        "tracks",
        key or ",".join(str(track) for track, _ in popularity),
        {"tracks": elements},
        **kwargs,
    )


def make_feature_lookup(elements: list, key: str | None = None, **kwargs) -> dict:
    key = key or ",".join(str(element and element["id"]) for element in elements)
    return make_response("features", key, {"audio_features": elements}, **kwargs)


def make_audio_features(track: str | None, **overrides) -> dict:
    """Generate realistic audio features seeded by the track id, then apply ``overrides``."""
    rng = random.Random(track or "")
    row = {"id": track, **{name: round(rng.random(), 4) for name in AUDIO_FEATURES}}
    row |= {"key": rng.randrange(12), "mode": rng.randrange(2), "time_signature": 4}
    return (
        row
        | {
            "tempo": round(rng.uniform(60, 180), 3),
            "loudness": round(rng.uniform(-30, -2), 3),
        }
        | overrides
    )


def _make_edge_case_responses(rng: random.Random, ids: list[str]) -> list[dict]:
    invalid_json = [
        None,
        "",
        " ",
        "<html>",
        "404 Not Found",
        '{"items":[]} x',
        '{"items":[]}{"items":[]}',
        '{"items":[{',
    ]
    schema_mismatches = [
        "[]",
        "null",
        "7",
        '"items"',
        '{"Items":[]}',
        '{"items":{}}',
        '{"items":null}',
        '[{"items":[]}]',
    ]
    timestamps = [
        "2024-02-30T10:00:00Z",
        "2024-03-10T02:30:00Z",
        "2024-01-01T10:00:00",
        "2024-01-01T10:00:00Z\n",
        None,
    ]
    timestamped_items = [
        {"added_at": timestamp, "track": {"id": track}}
        for timestamp, track in zip(timestamps, ids)
    ]
    rows = [
        *(
            make_response("page", "long", body, 0, second=9000 + i)
            for i, body in enumerate(invalid_json + schema_mismatches)
        ),
        *(
            make_listing("ann", ["never"], status=status, second=9000)
            for status in (None, 203, 429)
        ),
        make_response("Page", "long", {"items": []}, 0),
        make_response("tracks", "wrong array", {"items": []}),
        make_response(
            "tracks",
            "extra",
            ' {"items": 5, "tracks": [null, {}, {"id": "t\\u0030", "New": [true]}]}\n',
        ),
        make_listing("ann", ["superseded"], second=-10),
        make_listing("ann", ["long", "chart", None, "chart", "unfetched"]),
        make_listing("Ann", ["chart"], total=51),
        make_listing("Ann", ["long"], offset=50),
        make_listing("안나 b", ["holed", "headless", "stamped", "untold"]),
        make_listing("quiet", []),
        make_listing("nulls only", ["local"]),
        make_listing("looper", ["loop"]),
        make_listing("no offset", ["chart"], offset=None),
        make_page("long", rng.choices(ids, k=100), 130),
        make_page("long", rng.choices(ids, k=30), 130, 100),
        *(make_page("long", ids[:3], 230, offset) for offset in (200, 50, -100, None)),
        *(
            make_page("chart", rng.sample(ids, 12), 12, second=second // 2)
            for second in range(40)
        ),
        make_page("holed", ids[10:14], 250),
        make_page("holed", ids[20:24], 250, 200),
        make_page("headless", ids[:5], 105, 100),
        make_page("untold", ids[30:33], None),
        make_page("untold", ids[40:43], 103, 100),
        make_page("emptied", [], 0),
        make_page("local", [None, None], 2),
        make_page("loop", ["twin1"] * 30 + ["twin2", "t1"], 32),
        make_response(
            "page",
            "stamped",
            {"total": 8, "items": [*timestamped_items, None, {}, {"track": None}]},
            0,
        ),
    ]
    for batch in (ids[:50], ids[50:100], ids[100:]):
        rows.append(
            make_track_lookup(
                [
                    (track, 40 if "twin" in track else rng.randrange(100))
                    for track in batch
                ]
            )
        )
        features = [
            make_audio_features("twin" if "twin" in track else track, id=track)
            for track in batch[2:]
        ]
        rows.append(
            make_feature_lookup(
                [None, *features], ",".join(batch), second=len(rows) * 45
            )
        )
    rows += [
        make_track_lookup(
            [("t7", rng.choice([1, 2, 2, None])), ("t7", None)], second=90 * i
        )
        for i in range(45)
    ]
    rows += [
        make_feature_lookup([make_audio_features("t7")], "t7,t7", second=second)
        for second in (0, 0, 3690, 7650.5)
    ]
    rows += [
        make_track_lookup(
            [("t8", 5), (None, 1)], "t8,None,, gone,gone,gone", second=second
        )
        for second in (5, 6)
    ]
    rows += [
        make_feature_lookup(
            [
                make_audio_features("t9", tempo=None),
                make_audio_features("audio only", energy=2e-05, valence=0),
            ],
            second=9999,
        )
    ]
    return rows + rng.choices(rows, k=25)


def _make_edge_case_catalog(rng: random.Random, ids: list[str]) -> tuple[list, list]:
    catalog_ids = [
        *ids[:110],
        *(f"other{i}" for i in range(150)),
        "T1",
        "t1 ",
        'é"\\',
        "😀",
        "～",
    ]
    same_feature_ids = [f"twin{i}" for i in range(1, 12)]
    tracks = [(track, rng.randrange(-1, 100)) for track in catalog_ids] + [
        (track, 40) for track in same_feature_ids
    ]
    features = [make_audio_features(track) for track in catalog_ids] + [
        make_audio_features("twin", id=track) for track in same_feature_ids
    ]
    invalid_features = {
        "nan": {"tempo": NAN},
        "inf": {"loudness": -INF},
        "modeless": {"mode": None},
    }
    invalid_features |= {
        "wild": {
            "tempo": 999.0,
            "key": 24,
            "valence": 1.25,
            "mode": -1,
            "loudness": 0.5,
        }
    }
    tracks += [
        (track, 3) for track in [*invalid_features, "blank", "no audio", None, None]
    ]
    tracks += (
        [("unrated", None), ("t2", None), ("t3", -5)] + [tracks[4]] * 6 + [("t5", 100)]
    )
    features += [
        make_audio_features(track, **overrides)
        for track, overrides in invalid_features.items()
    ]
    features += [
        make_audio_features("unrated"),
        make_audio_features("no track"),
        make_audio_features(None),
        {"id": "blank"},
        {},
    ]
    features += [features[4]] * 4 + [
        make_audio_features("t5", key=-1),
        make_audio_features("other1", energy=0.01),
        make_audio_features("t6", energy=NAN),
    ]
    return tracks, features


def _make_edge_case_libraries(
    rng: random.Random, ids: list[str]
) -> tuple[list, list, list]:
    playlists = [
        ("ann", "long", 0),
        ("ann", "chart", 1),
        ("ann", "chart", 2),
        ("ann", None, 3),
        ("ann", "beyond", 50),
    ]
    playlists += [
        ("Ann", "chart", 0),
        ("안나 b", "emptied", 49),
        ("안나 b", "itemless", 0),
        ("looper", "loop", 0),
    ]
    playlists += [
        ("too far", "long", 50),
        ("unknown only", "strange", 0),
        ("nulls only", "local", 0),
    ]
    tracks_by_playlist = {
        "long": rng.choices([*ids, None], k=230),
        "chart": rng.sample(ids, 12),
        "emptied": ids[60:66],
        "loop": ["twin1"] * 130 + ["twin3"],
        "strange": ["not in the catalog"],
        "local": [None],
        "beyond": ["other2"],
        "unlisted": ["other3"],
    }
    added_times = [None, datetime(2023, 5, 1), datetime(2023, 11, 1, 23, 59, 59)]
    added_times += [datetime(2023, 11, 2), datetime(2023, 12, 9)]
    items = [
        (playlist_id, 2 * pos, track, rng.choice(added_times))
        for playlist_id, tracks in tracks_by_playlist.items()
        for pos, track in enumerate(tracks)
    ]

    def make_centroid() -> list[float]:
        return [rng.gauss(0, 0.7) for _ in range(12)]

    duplicate_centroid = make_centroid()
    models = {
        "ann": [
            duplicate_centroid,
            make_centroid(),
            duplicate_centroid,
            [25.0] * 12,
            None,
            [0.0] * 13,
            *(make_centroid() for _ in range(8)),
        ],
        "Ann": [[NAN] * 12, make_centroid(), make_centroid()],
        "looper": [make_centroid(), make_centroid()],
        "no library": [make_centroid()],
        "unknown only": [make_centroid()],
        "안나 b": [[None] + [0.0] * 11, []],
    }
    centroids = [
        (user_id, cluster, centroid, date(2023, 11, 1) - timedelta(days=cluster))
        for user_id, model in models.items()
        for cluster, centroid in enumerate(model)
    ]
    return playlists + playlists[:3], items + rng.choices(items, k=40), centroids


def _make_edge_case_runs(rng: random.Random) -> tuple[list, list]:
    day_offsets = [0, 0, 1, 2, -9, -10, -11, -30, 21, 22, 60]
    users = ["ann", "ann", "Ann", "안나 b", None]
    runs = [
        (
            run_id,
            rng.choice(users),
            at(86400 * rng.choice(day_offsets) + rng.randrange(4000)),
        )
        for run_id in range(40)
    ]
    bodies = [
        '{"id":"p1"}',
        '{"id":"p2"}',
        '{"owner":{"id":"x"},"id":"p3"}',
        '{"id":7}',
        '{"id":"p4"',
        '["p5"]',
        None,
    ]
    receipts = []
    for receipt_id in range(260):
        run_id, _, requested_at = rng.choice(
            [
                runs[1],
                rng.choice(runs[5:]),
                rng.choice(runs[5:]),
                (99, None, START_TIME),
            ]
        )
        step = rng.choice(["create", "create", "add"])
        status = rng.choice([200, 201, 201, 429, None])
        sent_at = requested_at + timedelta(
            seconds=rng.choice([-5, 0, 12.25, 12.25, 3600, 3600.5, 90000])
        )
        playlist_id = rng.choice(["p1", "p2", None]) if step == "add" else None
        receipts.append(
            (receipt_id, run_id, step, playlist_id, status, sent_at, rng.choice(bodies))
        )
    return runs + runs[:5], receipts + receipts[:20]


def make_edge_case_rows(seed: int = 7) -> dict[str, list]:
    """Generate shuffled rows for all tables, covering nulls, duplicates, ties, hot keys, gaps and malformed text."""
    rng = random.Random(seed)
    ids = [f"t{i}" for i in range(120)] + ["twin1", "twin2"]
    tables = {"responses": _make_edge_case_responses(rng, ids)}
    tables |= zip(
        ("catalog_tracks", "catalog_features"), _make_edge_case_catalog(rng, ids)
    )
    tables |= zip(
        ("saved_playlists", "saved_items", "saved_centroids"),
        _make_edge_case_libraries(rng, ids),
    )
    tables |= zip(("run_requests", "publish_receipts"), _make_edge_case_runs(rng))
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def make_degenerate_rows() -> dict[str, list]:
    """Generate rows where all tracks have identical features and each kind of string id includes an empty string."""
    ids, users = ["", "a", "b", "c", "d"], ["", "ann"]
    features = [make_audio_features("same", id=track) for track in ids]
    return {
        "responses": [
            *(make_listing(user, ["p"]) for user in users),
            make_page("p", ["", "a"] * 15, 30),
            make_page("", ["b"], 1),
            make_track_lookup([("", 7)]),
            make_feature_lookup(features[:1]),
        ],
        "catalog_tracks": [(track, 7) for track in ids],
        "catalog_features": features,
        "saved_playlists": [(user, "", 0) for user in users],
        "saved_items": [("", pos, ids[pos % 2], at(pos)) for pos in range(30)],
        "saved_centroids": [
            (user, c, [1e30 * c] * 12, date(2023, 1, 1))
            for user in users
            for c in (-1, 0, 1)
        ],
        "run_requests": [(0, "", START_TIME)],
        "publish_receipts": [(0, 0, "create", None, 201, START_TIME, '{"id":""}')],
    }
