"""Explode video files into one row per frame.

Uncompressed frame stacks (NPY files of shape frames x height x width x 3, BGR) are sliced using
only built-in SQL functions. Compressed formats such as MP4 require a decoder function.

An unreadable, empty or truncated video produces one error row with ``problem`` set and no frame,
after any complete frames it contains.
"""

from collections.abc import Callable, Sequence
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    struct,
    when,
    zeroifnull,
)

from sightmill.common.rejects import ERROR_COLUMN, select_rejected_rows
from sightmill.common.sizing import get_target_partitions
from sightmill.functions.npy import NPY_MAGIC
from sightmill.functions.pixels import UnreadableImageError
from sightmill.functions.video_decoders import SeekableDecoder, VideoDecoder
from sightmill.models.networks import Network
from sightmill.operators.image_map import (
    BGR_PIXEL_READER,
    map_images,
    video_files,
    make_video_range_reader,
)
from sightmill.operators.images import embed_images, get_image_dimensions

FRAMES_PER_CLIP = 256
# Each range of a compressed video holds a copy of the entire file, so ranges are longer than clips.
FRAMES_PER_RANGE = 2048

# The NPY header of a frame stack is a Python dict literal with these entries in any order. In the
# patterns, a space matches optional whitespace and L is the Python 2 long integer suffix.
_NUMBER_PATTERN = r"(0+|[1-9][0-9]*)L?"
_SHAPE_PATTERN = (
    rf"\( {_NUMBER_PATTERN} , {_NUMBER_PATTERN} , {_NUMBER_PATTERN} , 3L? ,? \)"
)
_quoted_pattern = r"(?:\x27{0}\x27|\x22{0}\x22)".format
_HEADER_ENTRY_PATTERNS = (
    f"{_quoted_pattern('descr')} : {_quoted_pattern('(?:[|<>=]?(?:u1|B)|uint8)')}",
    f"{_quoted_pattern('fortran_order')} : False",
    f"{_quoted_pattern('shape')} : {_SHAPE_PATTERN}",
)
_NPY_HEADER_PATTERN = (
    r"^ \{ (?:"
    + "|".join(map(" , ".join, permutations(_HEADER_ENTRY_PATTERNS)))
    + r") ,? \} \z"
)

_FRAME_BYTES_SQL = "(3L * height * width)"


def parse_frame_stack_headers(videos: DataFrame) -> DataFrame:
    """Add ``height``, ``width``, ``data_start``, ``n_frames`` (complete frames) and ``problem``."""
    # The magic bytes and version are followed by a two- or four-byte header length.
    header_start = f"""
        CASE WHEN substring(opening, 1, 6) != X'{NPY_MAGIC.hex()}' THEN NULL
             WHEN substring(opening, 7, 2) = X'0100' THEN 10
             WHEN substring(opening, 7, 2) IN (X'0200', X'0300') THEN 12 END"""
    uint16_length, uint32_length = (
        _little_endian_sql("opening", 9, n_bytes) for n_bytes in (2, 4)
    )
    header_length = (
        f"if(substring(opening, 7, 1) = X'01', {uint16_length}, {uint32_length})"
    )
    header_text = (
        "decode(substring(content, header_start + 1, int(header_length)), 'ISO-8859-1')"
    )
    header = f"if(header_start + header_length <= n_bytes, {header_text}, NULL)"
    n_frames = """
        CASE WHEN is_stack AND declared IS NOT NULL AND height > 0 AND width > 0
             THEN floor(least(declared, (n_bytes - data_start) / (3 * height * width))) END"""
    error_reason = """
        CASE WHEN zeroifnull(n_bytes) = 0 THEN 'no_content'
             WHEN n_frames IS NULL THEN 'unreadable'
             WHEN n_frames < declared THEN 'cut_off'
             WHEN n_frames = 0 THEN 'no_frames' END"""

    def dimension_sql(group: int) -> str:
        """Build SQL for a shape dimension as a double, since a corrupt header may declare any size."""
        return f"try_cast(regexp_extract(header, {_regex_sql(_SHAPE_PATTERN)}, {group}) AS double)"

    df = _add_columns_without_inlining(
        videos, opening="substring(content, 1, 12)", n_bytes="length(content)"
    )
    df = _add_columns_without_inlining(
        df, header_start=header_start, header_length=header_length
    )
    df = _add_columns_without_inlining(
        df, header=header, data_start="header_start + header_length"
    )
    df = _add_columns_without_inlining(
        df,
        is_stack=f"header RLIKE {_regex_sql(_NPY_HEADER_PATTERN)}",
        declared=dimension_sql(1),
        height=dimension_sql(2),
        width=dimension_sql(3),
    )
    return _add_columns_without_inlining(df, n_frames=n_frames).select(
        *videos.columns,
        *(col(dim).try_cast("int").alias(dim) for dim in ("height", "width")),
        "data_start",
        zeroifnull("n_frames").alias("n_frames"),
        expr(error_reason).alias(ERROR_COLUMN),
    )


def extract_video_frames(
    videos: DataFrame, decoder: VideoDecoder | None = None
) -> DataFrame:
    """Replace ``content`` with ``frame_no``, ``height``, ``width``, BGR ``pixels``, ``problem``."""
    if decoder is None:
        return _explode_frames(_split_into_clips(parse_frame_stack_headers(videos)))

    def to_bgr_columns(frames):
        dimensions = zip(*(frame.shape[:2] for frame in frames))
        return *dimensions, [frame[:, :, ::-1].tobytes() for frame in frames]

    return map_images(
        videos,
        video_files(decoder),
        "height int, width int, pixels binary",
        to_bgr_columns,
    )


def find_corrupt_videos(videos: DataFrame, decoder: VideoDecoder) -> DataFrame:
    """Return videos with a ``problem``, without ``content``. Pixels stay in the decoding task."""
    return select_rejected_rows(
        get_image_dimensions(videos, video_files(decoder)),
        *videos.drop("content").columns,
    )


def embed_video_frames(
    videos: DataFrame, network: Network, decoder: VideoDecoder | None = None
) -> DataFrame:
    """Replace ``content`` with ``frame_no``, ``features`` and ``problem``.

    Short videos are embedded in the task that reads them. Long videos are split into segments and
    repartitioned to avoid stragglers; for compressed videos this requires a
    :class:`SeekableDecoder`. Decoded frames are never shuffled because they are too large.
    """
    passthrough_cols = videos.drop("content").columns
    if decoder is None:

        def embed_clips(clips: DataFrame) -> DataFrame:
            return embed_images(_explode_frames(clips), network, BGR_PIXEL_READER)

        stacks = parse_frame_stack_headers(videos)
        return _embed_short_and_long_videos(
            stacks, passthrough_cols, FRAMES_PER_CLIP, _split_into_clips, embed_clips
        )
    if isinstance(decoder, SeekableDecoder):

        def embed_ranges(ranges: DataFrame) -> DataFrame:
            frame_no = (
                col("frame_no") + col("_clip_no").cast("bigint") * FRAMES_PER_RANGE
            )
            embeddings = embed_images(ranges, network, make_video_range_reader(decoder))
            return embeddings.withColumn("frame_no", frame_no).drop("_clip_no")

        metadata_cols = {
            "n_frames": _count_frames(decoder),
            ERROR_COLUMN: lit(None).cast("string"),
        }
        df = videos.withColumns(metadata_cols)
        return _embed_short_and_long_videos(
            df, passthrough_cols, FRAMES_PER_RANGE, _split_into_ranges, embed_ranges
        )
    return embed_images(videos, network, video_files(decoder))


def _embed_short_and_long_videos(
    videos: DataFrame,
    passthrough_cols: Sequence[str],
    max_frames: int,
    split_fn: Callable[[DataFrame], DataFrame],
    embed_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Embed in two passes over one scan: short videos first, then shuffled segments of long videos.

    Rows belonging to the other pass are passed through in a struct, with a sentinel error so that
    they are skipped.
    """
    video_cols = videos.drop(*passthrough_cols).columns
    result_struct = struct("frame_no", "features", ERROR_COLUMN)

    def unpack_video(df: DataFrame, video: Column, other_pass_col: Column) -> DataFrame:
        fields = {name: video[name] for name in video_cols}
        fields[ERROR_COLUMN] = when(video.isNull(), "other_pass").otherwise(
            fields[ERROR_COLUMN]
        )
        return df.select(
            *passthrough_cols,
            other_pass_col,
            *(field.alias(name) for name, field in fields.items()),
        )

    is_long = col("n_frames") > max_frames
    video_struct = struct(*video_cols)
    first_pass_df = unpack_video(
        videos, when(~is_long, video_struct), when(is_long, video_struct).alias("_long")
    )
    first_pass_result = when(col("_long").isNull(), result_struct).alias("_done")
    segments = split_fn(
        unpack_video(embed_fn(split_fn(first_pass_df)), col("_long"), first_pass_result)
    )
    embeddings = embed_fn(
        segments.repartition(
            get_target_partitions(videos.sparkSession), *passthrough_cols, "_clip_no"
        )
    )
    return embeddings.withColumn("_done", coalesce("_done", result_struct)).select(
        *passthrough_cols, "_done.*"
    )


def _count_frames(decoder: SeekableDecoder) -> Column:
    def count_or_zero(content: bytes | None) -> int:
        try:
            return decoder.count_frames(content) if content else 0
        except UnreadableImageError:
            return 0

    @arrow_udf("bigint")
    def count_frames_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [count_or_zero(content.as_py()) for content in contents], pa.int64()
        )

    return count_frames_udf("content")


def _split_into_ranges(videos: DataFrame) -> DataFrame:
    """Return one row per range of ``FRAMES_PER_RANGE`` frames; the last range is open-ended."""
    starts = sequence(lit(0), greatest("n_frames", lit(1)) - 1, lit(FRAMES_PER_RANGE))
    stop = col("start") + FRAMES_PER_RANGE
    ranges = videos.select("*", posexplode_outer(starts).alias("_clip_no", "start"))
    return ranges.withColumn("stop", when(stop < col("n_frames"), stop)).drop(
        "n_frames"
    )


def _split_into_clips(stacks: DataFrame) -> DataFrame:
    """Return one row per clip of ``FRAMES_PER_CLIP`` frames, plus an error row per invalid video."""
    frame_data = (
        f"substring(content, int(data_start) + 1, int(n_frames * {_FRAME_BYTES_SQL}))"
    )
    clips = f"if(n_frames > 0, {_cut(frame_data, f'{FRAMES_PER_CLIP} * {_FRAME_BYTES_SQL}')}, array())"
    error_marker = f"if({ERROR_COLUMN} IS NULL, array(), array(binary(NULL)))"
    return (
        stacks.selectExpr(
            "*", f"posexplode(concat({clips}, {error_marker})) AS (_clip_no, _clip)"
        )
        .withColumn(ERROR_COLUMN, when(col("_clip").isNull(), col(ERROR_COLUMN)))
        .drop("content", "data_start", "n_frames")
    )


def _explode_frames(clips: DataFrame) -> DataFrame:
    passthrough_cols = clips.drop(
        "_clip_no", "_clip", "height", "width", ERROR_COLUMN
    ).columns
    frame_array = f"if(_clip IS NULL, NULL, {_cut('_clip', _FRAME_BYTES_SQL)})"
    frame_no = expr(f"bigint(_clip_no) * {FRAMES_PER_CLIP} + _place").alias("frame_no")
    frames = clips.selectExpr(
        "*", f"posexplode_outer({frame_array}) AS (_place, pixels)"
    )
    return frames.select(
        *passthrough_cols, frame_no, "height", "width", "pixels", ERROR_COLUMN
    )


def _add_columns_without_inlining(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns via a generator so Spark does not inline their expressions into later filters."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def _regex_sql(pattern: str) -> str:
    """Build a SQL regex literal in which each space matches optional whitespace."""
    return "r'" + pattern.replace(" ", r"[ \t\f\r\n]*+") + "'"


def _cut(data: str, chunk_size: str) -> str:
    """Build SQL to split non-empty binary data into ``chunk_size`` chunks; the last may be shorter.

    Every read of a binary column copies it. Binding it to a lambda variable copies it once per
    row instead of once per chunk.
    """
    starts = f"sequence(1L, length(whole), {chunk_size})"
    chunk = f"substring(whole, int(start), int(least({chunk_size}, length(whole) - start + 1)))"
    return (
        f"transform(array({data}), whole -> transform({starts}, start -> {chunk}))[0]"
    )


def _little_endian_sql(data: str, start: int, n_bytes: int) -> str:
    """Build SQL to read a little-endian unsigned integer at the 1-based byte position ``start``."""
    byte_exprs = (
        f"substring({data}, {start + offset}, 1)" for offset in reversed(range(n_bytes))
    )
    return f"bigint(conv(hex(concat({', '.join(byte_exprs)})), 16, 10))"
