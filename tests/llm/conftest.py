import os
from pathlib import Path

import pytest

# tasks import the library, too
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH"))))

PROSE = (
    "the keeper of the old mill walked down to the river and saw that the water was higher than it had been in spring "
    "so he went back to the village to tell his neighbours about it before the rain came again"
).split()


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: prose, copies, near copies, junk, and odd ones."""
    prose = [" ".join(PROSE[i % 7 :] + [f"word{i}x{k}" for k in range(20)] + PROSE) for i in range(12)]
    long = " ".join(f"t{i % 5003}" for i in range(120_000))
    near = prose[0].replace("village", "town", 1)
    return [None, "", "  \n\t ", "one", "One", "two words", prose[0], prose[0].upper(), near, long, long, "\u00e9t\u00e9 \U0001f600 \x00 end", *prose]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with nulls in every column, a repeated row and columns of clashing names."""
    rows = [(i, t, [None, "a", "b"][i % 3], [None, "en"][i % 2], -1, "x") for i, t in enumerate(texts)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint, shard string")
