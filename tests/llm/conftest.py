import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))  # for Python workers


@pytest.fixture(scope="session")
def spark():
    from recallkit.session import local_session

    session = local_session(cores=4, shuffle_partitions=4, app="corpus-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: copies, near copies, repeated rows, nulls, blanks, a very long text,
    and columns whose names the jobs use themselves."""
    base = " ".join(f"word{k}" for k in range(60))
    line = "A shared sentence that several of the texts have in common."
    texts = {
        1: base, 2: base, 3: base.replace("word59", "other"), 4: "short text", 5: "SHORT  text\n", 6: "", 7: " \n\t", 8: None,
        9: f"{line}\nOwn words of the ninth text stand here.\n{line}", 10: f"First words. {line}\nMore of them follow here, as it seems.",
        11: " ".join(f"w{k % 5000}" for k in range(60_000)), 12: f"{line}\nOwn words of the ninth text stand here.",
    }
    rows = [(i, t, "en" if i % 2 else None, "src0" if i % 3 else None, 0, 1, "x") for i, t in texts.items()]
    rows += [rows[0], (None, base, "en", "src1", 0, 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard int, node long, removed string")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
