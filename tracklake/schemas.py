"""Declared schemas and keys of the playlist lake.

The landing zone holds playlist documents as exported by the music service's
web API. Bronze keeps each document nested, plus three control columns.
Silver holds one flat row per playlist item. Declaring these schemas, rather
than inferring them on every read, makes each read cheap (no inference pass
over the landing zone) and lets an empty landing directory read as zero rows
instead of failing.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import types as T

# Every artist, in track and album artist arrays alike.
ARTIST_DDL = "struct<href:string,id:string,name:string,type:string,uri:string>"

ALBUM_DDL = (
    "struct<album_type:string,"
    f"artists:array<{ARTIST_DDL}>,"
    "external_urls:struct<spotify:string>,"
    "href:string,id:string,name:string,"
    "release_date:string,release_date_precision:string,"
    "total_tracks:bigint,type:string,uri:string>"
)

TRACK_DDL = (
    f"struct<album:{ALBUM_DDL},"
    f"artists:array<{ARTIST_DDL}>,"
    "disc_number:bigint,duration_ms:bigint,explicit:boolean,"
    "external_ids:struct<isrc:string>,"
    "external_urls:struct<spotify:string>,"
    "href:string,id:string,is_local:boolean,name:string,popularity:bigint,"
    "preview_url:string,track_number:bigint,type:string,uri:string>"
)

ITEM_DDL = (
    "struct<added_at:string,added_by:struct<id:string,type:string>,"
    f"is_local:boolean,track:{TRACK_DDL}>"
)

# A playlist document, fields in name order as JSON inference returns them.
DOCUMENT_DDL = (
    "collaborative boolean, description string, "
    "external_urls struct<spotify:string>, "
    "followers struct<href:string,total:bigint>, "
    "href string, id string, name string, "
    "owner struct<display_name:string,href:string,id:string,type:string,uri:string>, "
    "public boolean, snapshot_id string, "
    f"tracks struct<href:string,items:array<{ITEM_DDL}>>, "
    "type string, uri string"
)

# Control columns bronze adds to each document.
PARTITION_COL = "partition"
MARKER_COL = "datesilver"
FILE_COL = "file_name"
CONTROL_DDL = f"{PARTITION_COL} string, {MARKER_COL} timestamp, {FILE_COL} string"

BRONZE_DDL = f"{DOCUMENT_DDL}, {CONTROL_DDL}"

SILVER_DDL = (
    "id_playlist string, album_type string, "
    f"artistas_album array<{ARTIST_DDL}>, "
    "external_urls struct<spotify:string>, "
    "href_album string, id_album string, name_album string, "
    "release_date string, release_date_precision string, total_tracks bigint, "
    "type_album string, uri_album string, "
    f"artista_Track array<{ARTIST_DDL}>, "
    "duration_ms bigint, isrc string, spotify string, "
    "href_track string, id_track string, name_track string, popularity_track bigint, "
    "track_number bigint, type_track string, uri_track string, "
    "partition string"
)

# Merge keys: a bronze row is one document per load date; a silver row is
# one playlist item per album, track and load date.
BRONZE_KEY = ("id", PARTITION_COL)
SILVER_KEY = ("id_playlist", "id_track", "id_album", PARTITION_COL)

# Scalar view of a bronze row, used by reports that do not need the
# nested document.
BRONZE_SCALAR_COLUMNS = ("id", "snapshot_id", PARTITION_COL, MARKER_COL, FILE_COL)

# Landing listing: one row per file, as Spark's binaryFile source gives it
# once renamed (path, modificationTime, length, content).
LANDING_DDL = "file_path string, modified_at timestamp, size_bytes bigint, body string"

DEFAULT_TIME_ZONE = "America/Sao_Paulo"


@lru_cache(maxsize=None)
def struct_type(ddl: str) -> T.StructType:
    """Parse a column-list DDL string into a StructType (needs an active session)."""
    parsed = T.StructType.fromDDL(ddl)
    if not isinstance(parsed, T.StructType):
        raise TypeError(f"not a struct DDL: {ddl[:60]}")
    return parsed


def document_schema() -> T.StructType:
    return struct_type(DOCUMENT_DDL)


def bronze_schema() -> T.StructType:
    return struct_type(BRONZE_DDL)


def bronze_schema_for(doc_schema: T.StructType) -> T.StructType:
    """Bronze's columns for documents of this schema."""
    return T.StructType(doc_schema.fields + struct_type(CONTROL_DDL).fields)


def silver_schema() -> T.StructType:
    return struct_type(SILVER_DDL)


def landing_schema() -> T.StructType:
    return struct_type(LANDING_DDL)
