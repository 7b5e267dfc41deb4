"""Raw inputs: reading the activity log and the song catalogue, validating and staging them."""

from starload.sources.raw import LogSource, SongSource, read_stations, read_trips
from starload.sources.staging import stage_events, stage_songs
from starload.sources.validation import truncated_values, type_violations

__all__ = [
    "LogSource",
    "SongSource",
    "read_stations",
    "read_trips",
    "stage_events",
    "stage_songs",
    "truncated_values",
    "type_violations",
]
