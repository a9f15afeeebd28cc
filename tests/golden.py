"""A small hand-made delivery (invented records, made up for the tests) that pins edge cases."""

import json
import os

# Event log lines, one JSON object each. Omitted keys load as NULL.
EVENT_LINES = [
    '{"page":"NextSong","userId":"1","firstName":"Ada","level":"free","song":"Alpha","artist":"Ann Trio","length":200.4,"sessionId":10,"ts":1541289600123,"registration":1.540919166796E12}',
    '{"page":"NextSong","userId":"1","firstName":"Ada","level":"free","song":"Alpha","artist":"Ann Trio","length":200.4,"sessionId":10,"ts":1541289600999}',
    '{"page":"NextSong","userId":"1","firstName":"Ada","level":"paid","song":"Beta","artist":"Bo Band","length":180.6,"sessionId":11,"ts":1546214400000}',
    '{"page":"Home","userId":"","level":"free","sessionId":12,"ts":1609459200000}',
    '{"page":"NextSong","userId":"2","firstName":"Ben","level":"free","song":"alpha","artist":"Ann Trio","length":200.4,"sessionId":13,"ts":1541293200000}',
    '{"page":"NextSong","userId":"2","firstName":"Ben","level":"free","song":"Alpha","artist":"Ann Trio","length":200.5,"sessionId":13,"ts":1541296800000}',
    '{"page":"Home","userId":3,"firstName":"Cal","level":"paid","song":"Alpha","artist":"Ann Trio","length":200.4,"sessionId":14,"ts":1541300400000}',
    '{"page":"NextSong","userId":"2","firstName":"Ben","level":"free","song":"Gamma","artist":"Cy","length":null,"sessionId":13,"ts":1541304000000}',
]

# Catalogue documents, one per file, spread over nested folders.
SONG_DOCS = {
    "A/B/C/SO1.json": {"song_id": "SO1", "title": "Alpha", "artist_id": "AR1", "artist_name": "Ann Trio", "artist_location": "Memphis", "artist_latitude": 35.5, "artist_longitude": -90.5, "duration": 200.2, "year": 2001},
    "republished/A/B/SO1.json": {"song_id": "SO1", "title": "Alpha", "artist_id": "AR1", "artist_name": "Ann Trio", "artist_location": "Memphis", "artist_latitude": 35.5, "artist_longitude": -90.5, "duration": 200.2, "year": 2001},
    "B/C/D/SO2.json": {"song_id": "SO2", "title": "Beta", "artist_id": "AR2", "artist_name": "Bo Band", "artist_location": "", "duration": 180.6, "year": 0},
    "B/C/E/SO3.json": {"song_id": "SO3", "title": "Beta", "artist_id": "AR2", "artist_name": "Bo Band", "artist_location": "Leeds", "duration": 180.9, "year": 1999},
    "C/D/E/SO4.json": {"song_id": "SO4", "title": "Gamma", "artist_id": "AR3", "artist_name": "Cy", "duration": None, "year": 0, "extra": "ignored"},
}

JSONPATHS = [
    "$.artist", "$.auth", "$.firstName", "$.gender", "$.itemInSession", "$.lastName", "$.length",
    "$.level", "$.location", "$.method", "$.page", "$.registration", "$.sessionId", "$.song",
    "$.status", "$.ts", "$.userAgent", "$.userId",
]


def write_delivery(root: str, event_lines=EVENT_LINES, songs=SONG_DOCS, pretty: bool = True) -> tuple[str, str]:
    """Write the log (two files in day folders, with a blank line) and the catalogue files."""
    log_root, song_root = os.path.join(root, "log_data"), os.path.join(root, "song_data")
    half = len(event_lines) // 2
    for day, chunk in (("2018/11/04", event_lines[:half]), ("2018/12/31", event_lines[half:])):
        os.makedirs(os.path.join(log_root, day), exist_ok=True)
        with open(os.path.join(log_root, day, "events.json"), "w", encoding="utf-8") as f:
            f.write("\n".join(chunk) + "\n   \n")
    for rel, doc in songs.items():
        path = os.path.join(song_root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(json.dumps(doc, indent=2 if pretty else None))
    return log_root, song_root
