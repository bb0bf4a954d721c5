"""Apply classifiers to vectors, uploads, camera frames and videos."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    col,
    concat,
    element_at,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    transform,
)

from sightmill.functions.columns import nested_literal
from sightmill.functions.video_decoders import VideoDecoder
from sightmill.models.classifier import Classifier
from sightmill.models.networks import Network
from sightmill.operators.image_map import BGR_PIXEL_READER, PNG_READER, ImageReader
from sightmill.operators.images import validate_frames, embed_images
from sightmill.operators.videos import embed_video_frames

FRAME_KEY = ["camera_id", "frame_no"]
UPLOAD_KEY = ["upload_id"]


def with_predictions(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Replace ``features`` with ``verdicts`` (each model's name and prediction) in one scan."""
    scored, score_cols = _add_score_columns(df, models)
    predictions = (
        struct(lit(name).alias("model"), *model.verdict(score_cols[name]))
        for name, model in models.items()
    )
    return scored.select(
        *df.drop("features").columns, array(*predictions).alias("verdicts")
    )


def classify_with_models(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Return one row per input row and ``model``, replacing ``features`` with the prediction."""
    # A plain inline would make Spark filter out empty arrays first, and so score every row twice.
    return (
        with_predictions(df, models)
        .select("*", inline_outer("verdicts"))
        .drop("verdicts")
    )


def compute_class_scores(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Return one row per input row, ``model`` and ``scored_label``, with the raw ``score``."""
    scored, score_cols = _add_score_columns(df, models)
    model_labels = [
        (name, label) for name, model in models.items() for label in model.labels
    ]
    class_scores = arrays_zip(
        nested_literal([name for name, _ in model_labels], "array<string>").alias(
            "model"
        ),
        nested_literal([label for _, label in model_labels], "array<string>").alias(
            "scored_label"
        ),
        concat(*score_cols.values()).alias("score"),
    )
    return scored.select(*df.drop("features").columns, inline(class_scores))


def vote(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Return each row's plurality-vote label and its ``n_votes``, breaking ties by model order."""
    labels = col("verdicts.predicted_label")
    vote_counts = transform(
        labels, lambda label: size(F.filter(labels, lambda x: x == label))
    )
    n_votes = array_max("_support")
    top_label = element_at(labels, array_position("_support", n_votes).cast("int"))
    return (
        with_predictions(df, models)
        .withColumn("_support", vote_counts)
        .withColumns({"predicted_label": top_label, "n_votes": n_votes})
        .drop("verdicts", "_support")
    )


def classify_uploads(
    uploads: DataFrame,
    network: Network,
    model: Classifier,
    reader: ImageReader = PNG_READER,
) -> DataFrame:
    """Return one prediction or ``problem`` per ``upload_id``, for batch or streaming input.

    Deduplication runs last, when the image data has been dropped and each row is only a few bytes.
    """
    embedded = embed_images(uploads, network, reader, repeats_by=UPLOAD_KEY)
    return model.classify(embedded).drop("features").dropDuplicates(UPLOAD_KEY)


def classify_frames(
    frames: DataFrame, network: Network, model: Classifier
) -> DataFrame:
    """Return one prediction or ``problem`` per raw camera frame, for batch or streaming input."""
    embedded = embed_images(
        validate_frames(frames), network, BGR_PIXEL_READER, repeats_by=FRAME_KEY
    )
    return model.classify(embedded).drop("features").dropDuplicates(FRAME_KEY)


def classify_videos(
    videos: DataFrame,
    network: Network,
    model: Classifier,
    decoder: VideoDecoder | None = None,
) -> DataFrame:
    """Return one prediction per complete video frame and one ``problem`` per corrupt video."""
    return model.classify(embed_video_frames(videos, network, decoder)).drop("features")


def _add_score_columns(
    df: DataFrame, models: Mapping[str, Classifier]
) -> tuple[DataFrame, dict[str, str]]:
    """Add a score column per model; return the DataFrame and a model-to-column name mapping."""
    score_cols = {name: f"_scores{index}" for index, name in enumerate(models)}
    for name, model in models.items():
        df = model.with_scores(df, score_cols[name])
    return df, score_cols
