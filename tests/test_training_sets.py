from cardrisk.jobs.training import write_training_sets
from cardrisk.models.training_sets import TrainingSets
from cardrisk.operators.smote import oversample
from cardrisk.sources.folders import Folder
from tests.builders import make_df, make_transaction
from tests.comparing import assert_rows_equal, collect_sorted_rows


def test_train_and_balanced_sets_reuse_encoded_rows_without_rescanning_history(
    spark, folder, monkeypatch
):
    rows = [
        make_transaction(n, amount=n, outcome=n >= 20) for n in (*range(60), 1, 1, 30)
    ]
    rows += [
        make_transaction(31, amount=99, outcome=True),
        make_transaction(60, outcome=None),
    ]
    rows += [make_transaction(61, gender=None, customer_age=None)]
    rows += [make_transaction(62, outcome=True) | {"txn_id": None}]
    history_df = (folder / "history").replace_rows(make_df(spark, rows))
    reads_history = {}
    original_replace_rows = Folder.replace_rows

    def spy_replace_rows(target, df):
        reads_history[target.path] = bool(
            {*df.inputFiles()} & {*history_df.inputFiles()}
        )
        return original_replace_rows(target, df)

    monkeypatch.setattr(Folder, "replace_rows", spy_replace_rows)
    write_training_sets(history_df, folder)

    sets = TrainingSets.prepare(history_df)
    encoding = sets.encoding
    train_dir = folder / "train"
    balanced_dir = folder / "balanced"
    expected_df = oversample(
        encoding.compact_vectors(sets.train), coded=encoding.n_levels
    )
    assert collect_sorted_rows(balanced_dir.read_rows()) == collect_sorted_rows(
        expected_df
    )
    expected_df = encoding.labelled_vectors(sets.train)
    assert collect_sorted_rows(
        train_dir.read_rows().drop("is_synthetic")
    ) == collect_sorted_rows(expected_df)
    assert not reads_history[train_dir.path]
    assert not reads_history[balanced_dir.path]


def test_empty_history_produces_empty_sets(spark, folder):
    report_df = write_training_sets(make_df(spark, []), folder)
    assert_rows_equal(
        report_df, [(name, 0, 0, 0, 0, 11) for name in ("train", "test", "balanced")]
    )
