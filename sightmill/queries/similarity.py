"""Cosine similarity queries for sample pairs, classes and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from sightmill.common.rejects import filter_valid_rows
from sightmill.operators import neighbours, similarity
from sightmill.operators.images import embed_images
from sightmill.operators.scoring import UPLOAD_KEY
from sightmill.queries import inputs
from sightmill.queries.inputs import SAMPLES_SQL
from sightmill.sources.tables import read_table

_NORMS_SQL = f"""{SAMPLES_SQL},
measured AS (
    SELECT sample_id, label, vector, greatest(sqrt(list_dot_product(vector, vector)), 1e-6) AS norm
    FROM usable
),
firsts AS (
    SELECT * FROM measured WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY sample_id) = 1
)"""
_COSINE_SQL = "list_dot_product(a.vector, b.vector) / (a.norm * b.norm)"


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity per distinct input pair; null for missing or unusable samples."""
    pairs = read_table(spark, data_dir, "sample_pairs").dropna().distinct()
    return similarity.compute_pair_cosines(
        pairs, inputs.read_usable_samples(spark, data_dir)
    )


PAIR_COSINES_SQL = f"""
WITH {_NORMS_SQL}
SELECT sample_a, sample_b, {_COSINE_SQL} AS cosine
FROM (SELECT DISTINCT * FROM sample_pairs WHERE sample_a IS NOT NULL AND sample_b IS NOT NULL)
LEFT JOIN measured a ON a.sample_id = sample_a LEFT JOIN measured b ON b.sample_id = sample_b
"""


def within_class_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between each sample and the first sample of its class."""
    return similarity.compute_within_class_similarity(
        inputs.read_valid_samples(spark, data_dir)
    )


WITHIN_CLASS_COSINES_SQL = f"""
WITH {_NORMS_SQL}
SELECT a.sample_id, label, b.sample_id AS first_id, {_COSINE_SQL} AS cosine
FROM measured a JOIN firsts b USING (label)
"""


def between_class_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between the first samples of each pair of classes."""
    return similarity.compute_between_class_similarity(
        inputs.read_valid_samples(spark, data_dir)
    )


BETWEEN_CLASS_COSINES_SQL = f"""
WITH {_NORMS_SQL}
SELECT a.label AS label_a, b.label AS label_b, a.sample_id AS sample_a, b.sample_id AS sample_b,
       {_COSINE_SQL} AS cosine
FROM firsts a JOIN firsts b ON a.label < b.label
"""


def mean_similarity_by_class_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cosine similarity within and between classes to measure separability."""
    return similarity.compute_mean_similarity(
        inputs.read_valid_samples(spark, data_dir)
    )


MEAN_COSINES_SQL = f"""
WITH {_NORMS_SQL},
elements AS (
    SELECT label, generate_subscripts(vector, 1) AS place, unnest(vector) / norm AS x
    FROM measured WHERE label IS NOT NULL
),
sums AS (
    SELECT label, place, count(*) AS n, sum(x) AS total, sum(x * x) AS squares
    FROM elements GROUP BY label, place
)
SELECT a.label AS label_a, b.label AS label_b,
       if(a.label = b.label, a.n * (a.n - 1) // 2, a.n * b.n) AS n_pairs,
       sum(if(a.label = b.label, (a.total * a.total - a.squares) / 2, a.total * b.total))
           / nullif(n_pairs, 0) AS mean_cosine
FROM sums a JOIN sums b ON a.place = b.place AND a.label <= b.label
GROUP BY a.label, b.label, a.n, b.n
"""


def similarity_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cosine similarity quantiles within and between classes to measure overlap."""
    return similarity.estimate_similarity_quantiles(
        inputs.read_valid_samples(spark, data_dir)
    )


def most_similar_to_class_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten exact nearest neighbours of the first sample of each class."""
    return neighbours.find_most_similar_to_examples(
        inputs.read_usable_samples(spark, data_dir), k=10
    )


CLOSEST_TO_EXAMPLES_SQL = f"""
WITH {_NORMS_SQL},
compared AS (
    SELECT a.label, a.sample_id AS example_id, b.sample_id AS match_id, b.label AS match_label,
           {_COSINE_SQL} AS cosine
    FROM firsts a JOIN measured b ON a.sample_id <> b.sample_id
)
SELECT label, example_id,
       row_number() OVER (PARTITION BY label ORDER BY cosine DESC, match_id)::INT AS rank,
       match_id, match_label, cosine
FROM compared QUALIFY rank <= 10
"""


def nearest_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per sample to check whether they share its class."""
    return neighbours.find_nearest_neighbours(
        inputs.read_usable_samples(spark, data_dir), k=5
    )


def match_new_images_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each decodable upload to its approximate nearest neighbour among labelled samples."""
    uploads = inputs.read_media(spark, data_dir, "new_images").select(
        "upload_id", "content"
    )
    embeddings = embed_images(
        uploads, inputs.network(spark, data_dir), repeats_by=UPLOAD_KEY
    )
    vectors = filter_valid_rows(embeddings).dropDuplicates(UPLOAD_KEY)
    return neighbours.match_to_samples(
        vectors, "upload_id", inputs.read_valid_samples(spark, data_dir)
    )
