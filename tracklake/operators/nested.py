"""From nested playlist documents to flat rows.

Each operator is a narrow DataFrame transformation (``explode`` plus one
``select``), so flattening never shuffles and runs in the same stage as
the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracklake.schemas import PARTITION_COL

ITEMS_PATH = "tracks.items"

# Album fields renamed in silver because the track has a field of the same
# name; every other album field keeps its name.
ALBUM_RENAMES = {
    "href": "href_album",
    "id": "id_album",
    "name": "name_album",
    "artists": "artistas_album",
    "popularity": "popularity_album",
    "type": "type_album",
    "uri": "uri_album",
}

# Track fields taken into silver, with their silver names, in silver order.
TRACK_COLUMNS = (
    ("artists", "artista_Track"),
    ("duration_ms", "duration_ms"),
    ("external_ids.isrc", "isrc"),
    ("external_urls.spotify", "spotify"),
    ("href", "href_track"),
    ("id", "id_track"),
    ("name", "name_track"),
    ("popularity", "popularity_track"),
    ("track_number", "track_number"),
    ("type", "type_track"),
    ("uri", "uri_track"),
)


def nested_field(df: DataFrame, path: str) -> T.DataType:
    """The data type at a dotted path, looking through arrays."""
    dtype: T.DataType = df.schema
    for part in path.split("."):
        while isinstance(dtype, T.ArrayType):
            dtype = dtype.elementType
        if not isinstance(dtype, T.StructType):
            raise KeyError(path)
        dtype = dtype[part].dataType
    return dtype


def leaf(col: Column, path: str) -> Column:
    """Pick a leaf by dotted path; a null parent gives a null leaf."""
    for part in path.split("."):
        col = col.getField(part)
    return col


def explode_path(
    df: DataFrame,
    path: str = ITEMS_PATH,
    keep: tuple[str | Column, ...] = ("id", PARTITION_COL),
    alias: str = "item",
    position: str | None = None,
    outer: bool = False,
) -> DataFrame:
    """One row per element of a nested array, next to the parent's ``keep`` columns.

    A null, empty or missing array gives no row (``explode``), unless
    ``outer``, which keeps one row with a null element. ``position`` names
    a 0-based element index column.
    """
    arr = F.col(path)
    if position:
        fn = F.posexplode_outer if outer else F.posexplode
        return df.select(*keep, fn(arr).alias(position, alias))
    fn = F.explode_outer if outer else F.explode
    return df.select(*keep, fn(arr).alias(alias))


def expand_struct(struct_col: Column, struct_type: T.StructType, renames: dict[str, str] | None = None) -> list[Column]:
    """Every field of a struct as its own column, in struct order.

    ``renames`` maps field names to output names; a rename of a field the
    struct lacks does nothing, so no column is invented.
    """
    renames = renames or {}
    return [struct_col.getField(f.name).alias(renames.get(f.name, f.name)) for f in struct_type.fields]


def explode_items(bronze: DataFrame) -> DataFrame:
    """One row per playlist item, keeping the playlist's id and load date."""
    items = explode_path(bronze)
    return items.select(
        "id",
        PARTITION_COL,
        F.col("item.added_at").alias("added_at"),
        F.col("item.added_by.id").alias("added_by_id"),
        F.col("item.is_local").alias("is_local"),
        F.col("item.track.id").alias("id_track"),
    )


def album_columns(items: DataFrame, renames: dict[str, str] | None = None) -> list[Column]:
    album_type = nested_field(items, "item.track.album")
    return expand_struct(F.col("item.track.album"), album_type, ALBUM_RENAMES if renames is None else renames)


def expand_album(bronze: DataFrame) -> DataFrame:
    """Each item's album fields as columns, next to the playlist keys.

    Only the album's ``id`` is renamed (to ``id_album``), because ``id``
    is the playlist's.
    """
    items = explode_path(bronze)
    return items.select("id", PARTITION_COL, *album_columns(items, {"id": "id_album"}))


def extract_nested_fields(bronze: DataFrame) -> DataFrame:
    """Nested leaves picked by dotted path, each named after its leaf."""
    items = explode_path(bronze, keep=(F.col("id").alias("id_playlist"), PARTITION_COL))
    track = F.col("item.track")
    return items.select(
        "id_playlist",
        PARTITION_COL,
        leaf(track, "external_ids.isrc").alias("isrc"),
        leaf(track, "external_urls.spotify").alias("spotify"),
    )


def project_rename(bronze: DataFrame) -> DataFrame:
    """Album and track identity fields, with clashing names suffixed."""
    items = explode_path(bronze, keep=(F.col("id").alias("id_playlist"), PARTITION_COL))
    album = F.col("item.track.album")
    track = F.col("item.track")
    return items.select(
        "id_playlist",
        *[album.getField(f).alias(f"{f}_album") for f in ("href", "id", "name", "type", "uri")],
        *[track.getField(f).alias(f"{f}_track") for f in ("href", "id", "name", "popularity", "type", "uri")],
        PARTITION_COL,
    )


def silver_columns(items: DataFrame) -> list[Column]:
    """The silver columns of exploded items (column ``item``, keys beside it)."""
    track = F.col("item.track")
    return [
        F.col("id_playlist"),
        *album_columns(items),
        *[leaf(track, src).alias(dst) for src, dst in TRACK_COLUMNS],
        F.col(PARTITION_COL),
    ]


def flatten_tracks(bronze: DataFrame) -> DataFrame:
    """Playlist documents to silver rows: one per playlist item.

    Album fields come first, in album struct order (so a field the
    documents gain, such as an album popularity, appears in its place),
    then the track fields. A null track gives a row null in all but the
    playlist id and load date. Values pass unchanged and repeated items
    stay repeated.
    """
    items = explode_path(bronze, keep=(F.col("id").alias("id_playlist"), PARTITION_COL))
    return items.select(*silver_columns(items))


def flatten_keep_empty(bronze: DataFrame) -> DataFrame:
    """As :func:`flatten_tracks` over rows with an id, but a playlist without
    items keeps one row with only its id and load date set."""
    with_id = bronze.where(F.col("id").isNotNull())
    items = explode_path(with_id, keep=(F.col("id").alias("id_playlist"), PARTITION_COL), outer=True)
    return items.select(*silver_columns(items))


def flatten_with_position(bronze: DataFrame) -> DataFrame:
    """Playlist items with their 0-based position and parsed add time."""
    with_id = bronze.where(F.col("id").isNotNull())
    items = explode_path(with_id, keep=("id", PARTITION_COL, "file_name"), position="position")
    return items.select(
        "id",
        PARTITION_COL,
        "file_name",
        F.col("position").cast("int").alias("position"),
        F.to_timestamp(F.col("item.added_at")).alias("added_at"),
        F.col("item.track.id").alias("id_track"),
        F.col("item.track.album.id").alias("id_album"),
    )


# DuckDB statements of the same flattenings, over the bronze table.
_ITEMS_SQL = 'SELECT id, "partition", file_name, unnest(tracks.items) AS item FROM playlist_bronze'

SILVER_SELECT = """
  id AS id_playlist, item.track.album.album_type AS album_type, item.track.album.artists AS artistas_album,
  item.track.album.external_urls AS external_urls, item.track.album.href AS href_album,
  item.track.album.id AS id_album, item.track.album.name AS name_album,
  item.track.album.release_date AS release_date, item.track.album.release_date_precision AS release_date_precision,
  item.track.album.total_tracks AS total_tracks, item.track.album.type AS type_album,
  item.track.album.uri AS uri_album, item.track.artists AS artista_Track, item.track.duration_ms AS duration_ms,
  item.track.external_ids.isrc AS isrc, item.track.external_urls.spotify AS spotify,
  item.track.href AS href_track, item.track.id AS id_track, item.track.name AS name_track,
  item.track.popularity AS popularity_track, item.track.track_number AS track_number,
  item.track.type AS type_track, item.track.uri AS uri_track, "partition"
"""

FLATTEN_TRACKS_SQL = f"SELECT {SILVER_SELECT} FROM ({_ITEMS_SQL})"

EXPLODE_ITEMS_SQL = f"""
SELECT id, "partition", item.added_at AS added_at, item.added_by.id AS added_by_id,
       item.is_local AS is_local, item.track.id AS id_track
FROM ({_ITEMS_SQL})
"""

EXPAND_STRUCT_SQL = f"""
SELECT id, "partition", item.track.album.album_type AS album_type, item.track.album.artists AS artists,
       item.track.album.external_urls AS external_urls, item.track.album.href AS href,
       item.track.album.id AS id_album, item.track.album.name AS name,
       item.track.album.release_date AS release_date, item.track.album.release_date_precision AS release_date_precision,
       item.track.album.total_tracks AS total_tracks, item.track.album.type AS type, item.track.album.uri AS uri
FROM ({_ITEMS_SQL})
"""

EXTRACT_NESTED_FIELDS_SQL = f"""
SELECT id AS id_playlist, "partition", item.track.external_ids.isrc AS isrc,
       item.track.external_urls.spotify AS spotify
FROM ({_ITEMS_SQL})
"""

PROJECT_RENAME_SQL = f"""
SELECT id AS id_playlist, item.track.album.href AS href_album, item.track.album.id AS id_album,
       item.track.album.name AS name_album, item.track.album.type AS type_album, item.track.album.uri AS uri_album,
       item.track.href AS href_track, item.track.id AS id_track, item.track.name AS name_track,
       item.track.popularity AS popularity_track, item.track.type AS type_track, item.track.uri AS uri_track,
       "partition"
FROM ({_ITEMS_SQL})
"""

FLATTEN_WITH_POSITION_SQL = """
SELECT id, "partition", file_name, CAST(pos - 1 AS INTEGER) AS position,
       CAST(item.added_at AS TIMESTAMPTZ) AS added_at, item.track.id AS id_track, item.track.album.id AS id_album
FROM (SELECT id, "partition", file_name, unnest(tracks.items) AS item,
             unnest(generate_series(1, len(tracks.items))) AS pos
      FROM playlist_bronze WHERE id IS NOT NULL)
"""

FLATTEN_KEEP_EMPTY_SQL = f"""
SELECT {SILVER_SELECT} FROM ({_ITEMS_SQL}) WHERE id IS NOT NULL
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, "partition"
FROM playlist_bronze WHERE id IS NOT NULL AND coalesce(len(tracks.items), 0) = 0
"""
