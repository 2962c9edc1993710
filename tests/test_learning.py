"""Tests for the ML models, checked by held-out accuracy and against exact reference results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitevec.models import classifier, segments
from sitevec.models.projection import Projection
from sitevec.models.segments import Segments, fit_segments
from sitevec.models.topics import TopicModel, fit_topic_model
from sitevec.operators.packing import pack_vectors
from sitevec.plans import learning
from sitevec.plans.rules_sql import WINNING_WRITES
from sitevec.plans.texts_sql import LATEST_TEXTS
from tests.support import (
    at,
    make_clustered_vectors,
    company,
    rows,
    sha256,
    collect_tuples,
    unit_vectors,
    make_vector_df,
    word_vector,
    write_tables,
)

SECTORS_SQL = "SELECT id, arg_max_null(sector, label_id) FROM sector_labels GROUP BY id"
SIZE_BANDS_SQL = """SELECT id, metadata.employee_size AS band FROM stored_vectors
    WHERE band IN ('1-10', '11-50', '51-200', '201-500', '500+')"""


def collect_with_vectors(result_df, data):
    """Return a job's output columns as arrays sorted by id, and the matching unit vectors."""
    ids, matrix = unit_vectors(data.sql("FROM stored_vectors"), "id", "embedding")
    columns = result_df.toArrow().sort_by("id").to_pydict()
    assert columns["id"] == ids
    return {name: np.array(values) for name, values in columns.items()}, matrix


def nearest_centroid_accuracy(matrix, labels):
    n_correct = 0
    for row in range(len(matrix)):
        train_vectors, train_labels = np.delete(matrix, row, 0), np.delete(labels, row)
        centroids = {
            label: train_vectors[train_labels == label].mean(0)
            for label in set(train_labels)
        }
        n_correct += labels[row] == min(
            centroids, key=lambda k: np.linalg.norm(centroids[k] - matrix[row])
        )
    return n_correct / len(matrix)


def test_segmentation_converges_and_saves_centroids(spark, data, out):
    actual, matrix = collect_with_vectors(
        learning.segment_companies(spark, data.dir, out.folder), data
    )
    assert set(actual["segment"]) == set(range(20))
    centroids = np.array(
        [matrix[actual["segment"] == segment].mean(0) for segment in range(20)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert np.allclose(
        actual["distance"], distances[np.arange(len(matrix)), actual["segment"]]
    )
    assert (distances.argmin(1) == actual["segment"]).mean() >= 0.95
    saved_df = out.table("segment_companies/segment_centres").read()
    assert np.allclose(Segments.from_frame(saved_df).centres, centroids)


@pytest.mark.parametrize("n_distinct, n_segments", [(1, 1), (3, 3), (6, 4)])
def test_rare_vectors_fill_segments_missed_by_sampling(spark, n_distinct, n_segments):
    rare_df = make_vector_df(spark, make_clustered_vectors(n_distinct))
    duplicates_df = spark.range(20_000).select(
        F.lit("copy"), F.lit(make_clustered_vectors(1)[0].tolist())
    )
    vectors = pack_vectors(rare_df.union(duplicates_df))
    assigned_df = fit_segments(vectors, 4).assign(vectors)
    assert collect_tuples(assigned_df.select("segment").distinct()) == [
        (n,) for n in range(n_segments)
    ]


def test_segmentation_handles_fewer_vectors_than_segments(spark):
    vectors = pack_vectors(make_vector_df(spark, make_clustered_vectors(4)))
    assigned_df = fit_segments(vectors, 20).assign(vectors)
    assert collect_tuples(assigned_df, "segment", "distance") == [
        (n, 0) for n in range(4)
    ]


def test_segments_are_described_by_distinctive_words(spark, tmp_path):
    topics = ["bread cakes", "steel pipes"]
    sites = [(f"https://www.{n}.test", topics[n % 2]) for n in range(30)]
    vectors = [
        {
            "id": sha256(url),
            "embedding": vector,
            "metadata": company(url, f"{topic} {url}"),
        }
        for (url, topic), vector in zip(
            sites, make_clustered_vectors(30, clusters=2, noise=0.1)
        )
    ]
    pages = [
        dict(
            response_id=n,
            url=url,
            fetched_at=at(),
            status_code=200,
            html=f"<p>Welcome, {topic}!",
        )
        for n, (url, topic) in enumerate(sites[:20])
    ]
    data_dir = write_tables(tmp_path, stored_vectors=vectors, site_responses=pages).dir
    summaries = rows(
        learning.describe_segments(spark, data_dir, k=2).orderBy("telling_words")
    )
    assert [
        (s["n_companies"], s["n_pages"], s["telling_words"]) for s in summaries
    ] == [
        (15, 10, "bread; cakes"),
        (15, 10, "pipes; steel"),
    ]
    assert [
        s["typical_companies"].count(topic) for s, topic in zip(summaries, topics)
    ] == [5, 5]


@pytest.mark.parametrize(
    "job, name, statement",
    [
        (learning.classify_sector, "sector", SECTORS_SQL),
        (learning.impute_size_band, "size", SIZE_BANDS_SQL),
    ],
    ids=["sector", "size"],
)
def test_held_out_accuracy_is_comparable_to_nearest_centroid(
    spark, sample, out, job, name, statement
):
    actual, matrix = collect_with_vectors(job(spark, sample.dir, out.folder), sample)
    labels = actual[f"known_{name}"]
    predictions = actual[f"predicted_{name}"]
    assert labels.tolist() == list(
        map(dict(sample.duck.sql(statement).fetchall()).get, actual["id"])
    )
    has_label = np.not_equal(labels, None)
    assert set(predictions) <= set(labels[has_label])
    accuracy = (labels == predictions)[has_label].mean()
    assert (
        accuracy
        >= nearest_centroid_accuracy(matrix[has_label], labels[has_label]) - 0.05
    )
    overall, *_ = collect_tuples(out.child(job.__name__).table("accuracy").read())
    assert overall == (None, has_label.sum(), pytest.approx(accuracy))


def test_held_out_prediction_matches_leave_one_out_refit(spark):
    label = F.expr(
        "CASE WHEN id = 0 THEN 'single' WHEN id < 14 THEN string(id % 3) END"
    )
    vectors = pack_vectors(
        make_vector_df(spark, make_clustered_vectors(16, noise=5)).withColumn(
            "label", label
        )
    )
    model = classifier.fit_discriminant(vectors, "label")
    held_out = dict(
        collect_tuples(model.predict_held_out(vectors, "label", "guess"), "id", "guess")
    )
    for key in ("000000", "000001", "000005", "000009", "000015"):
        refit_model = classifier.fit_discriminant(
            vectors.filter(F.col("id") != key), "label"
        )
        model_df = refit_model.to_frame(spark)
        prediction_df = classifier.predict(
            vectors.filter(F.col("id") == key), model_df, "guess"
        )
        assert prediction_df.first()["guess"] == held_out[key]


def test_only_labelled_row_gets_no_held_out_prediction(spark):
    df = make_vector_df(spark, make_clustered_vectors(3)).withColumn(
        "label", F.expr("if(id = 0, 'a', NULL)")
    )
    vectors = pack_vectors(df)
    model = classifier.fit_discriminant(vectors, "label")
    predictions_df = model.predict_held_out(vectors, "label", "x")
    assert [
        prediction for _, prediction in collect_tuples(predictions_df, "id", "x")
    ] == [None, "a", "a"]


def test_projection_matches_exact_pca(spark, data, out):
    projected_df = learning.learn_vector_projection(spark, data.dir, out.folder)
    actual, matrix = collect_with_vectors(projected_df, data)
    centred = matrix - matrix.mean(0)
    coordinates = actual["coordinates"]
    singular_values = np.linalg.svd(centred, compute_uv=False)
    assert np.allclose(np.linalg.norm(coordinates, axis=0), singular_values[:32])
    assert np.allclose(
        (coordinates**2).sum(1) + actual["residual"] ** 2, (centred**2).sum(1)
    )
    assert len(np.unique(coordinates, axis=0)) == len(np.unique(matrix, axis=0))
    saved_model = Projection.from_frame(
        out.table("learn_vector_projection/projection").read()
    )
    assert np.allclose((matrix - saved_model.mean) @ saved_model.axes.T, coordinates)


def test_new_companies_are_tagged_by_the_saved_models(spark, sample, out):
    tagged = rows(learning.tag_new_companies(spark, sample.dir, out.folder).sort("id"))
    ids, matrix = unit_vectors(sample.sql(f"FROM {WINNING_WRITES}"), "id", "embeddings")
    assert [row["id"] for row in tagged] == ids

    centroids = Segments.from_frame(
        out.table("segment_companies/segment_centres").read()
    ).centres
    nearest = np.linalg.norm(matrix[:, None] - centroids, axis=2).argmin(1)
    assert [row["segment"] for row in tagged] == nearest.tolist()
    mean, axes = Projection.from_frame(
        out.table("learn_vector_projection/projection").read()
    )
    assert np.allclose([row["coordinates"] for row in tagged], (matrix - mean) @ axes.T)

    unseen_sql = f"FROM ({SECTORS_SQL}) ANTI JOIN stored_vectors USING (id)"
    sectors = dict(sample.duck.sql(unseen_sql).fetchall())
    is_correct = [
        r["predicted_sector"] == sectors[r["id"]]
        for r in tagged
        if sectors.get(r["id"])
    ]
    assert len(is_correct) > 10 and np.mean(is_correct) > 0.6

    learning.tag_new_companies(spark, sample.dir, out.folder)
    assert not out.table("segment_companies/segment_centres").superseded_paths()


def test_trained_embedder_separates_sectors_better_than_word_overlap(
    spark, sample, out
):
    embedded_df = learning.train_text_embedder(spark, sample.dir, out.folder)
    actual = rows(embedded_df.sort("company_website"))
    texts = {
        row["company_website"]: row["scraped_text"] or ""
        for row in sample.sql(LATEST_TEXTS)
    }
    sectors = dict(sample.duck.sql(SECTORS_SQL).fetchall())
    assert [(row["company_website"], row["sector"]) for row in actual] == [
        (site, sectors.get(sha256(site)))
        for site in sorted(texts)
        if texts[site].split()
    ]
    labelled = [row for row in actual if row["sector"]]

    def nearest_neighbour_accuracy(vectors):
        normalised = vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9
        )
        nearest = (normalised @ normalised.T - 3 * np.eye(len(normalised))).argmax(1)
        return np.mean(
            [
                row["sector"] == labelled[n]["sector"]
                for row, n in zip(labelled, nearest)
            ]
        )

    embeddings = np.array([row["embedding"] for row in labelled])
    pages = [texts[row["company_website"]] for row in labelled]
    assert embeddings.shape[1] == 256 and set(
        np.linalg.norm(embeddings, axis=1).round(9)
    ) <= {0, 1}
    assert nearest_neighbour_accuracy(embeddings) > nearest_neighbour_accuracy(
        np.array([word_vector(page) for page in pages])
    )
    [recomputed] = TopicModel.from_frame(
        out.table("train_text_embedder/text_model").read()
    )(pages[:1])
    assert np.allclose(recomputed / np.linalg.norm(recomputed), embeddings[0])


def test_trained_embedder_covers_all_words_and_handles_scripts_without_spaces(spark):
    vocabulary = [f"word{n}" for n in range(5000)]
    texts = [
        "鋼管を製造する会社",
        "鋼管を製造します",
        "毎朝パンを焼く",
        "solitary",
        "?!",
        " ".join(vocabulary),
    ]
    corpus_df = spark.createDataFrame([(text,) for text in texts], ["text"])
    model = fit_topic_model(corpus_df, "text", dims=8, n_slots=2048)
    vectors = np.array(model([*texts, *vocabulary]))
    assert vectors.any(axis=1).all()
    anchor, similar, unrelated = (
        vector / np.linalg.norm(vector) for vector in vectors[:3]
    )
    assert anchor @ similar > anchor @ unrelated


def test_raises_on_non_convergence_and_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_PASSES", 0)
    monkeypatch.setattr(segments, "SAMPLE_PER_SEGMENT", 2)
    vectors = pack_vectors(
        make_vector_df(spark, make_clustered_vectors(3000, noise=100))
    )
    with pytest.raises(RuntimeError, match="unsettled"):
        segments.fit_segments(vectors, 5)
    with pytest.raises(ValueError, match="labels"):
        classifier.predict(vectors, spark.range(classifier.MAX_CLASSES + 1), "guess")
