"""Operators that return documents give every column back, whatever its name."""

import re
from pathlib import Path

import pytest

from fleetmetrics import llm
from fleetmetrics.llm import decontamination, mixing, simhash, toxicity
from tests.llm.documents import ODD

MODULES = {
    simhash: simhash.keep_first_documents,
    mixing: lambda docs: mixing.mix_documents(docs, total=1.0, epochs=1.0),
    decontamination: lambda docs: decontamination.drop_leaking_documents(docs, docs.sparkSession.createDataFrame([(1, "no such item here")], "item_id long, text string")),
    toxicity: lambda docs: toxicity.drop_toxic_documents(docs, toxicity.Model(toxicity.Network(), 0.0, {}, 2.0)),
}


@pytest.mark.parametrize("module", MODULES, ids=lambda m: m.__name__)
def test_columns_with_the_names_of_helpers(spark, module):
    written = "".join(p.read_text() for p in Path(llm.__file__).parent.glob("*.py"))
    names = sorted({n.lower() for n in re.findall(r'"(\w+)"', written)} - {"doc_id", "text", "source", "lang"})
    assert {"_hash", "_place", "_mix", "_pick", "first"} <= set(names)
    rows = [(i, t, s, None, *(f"{k}/{n}" for n in names)) for k, (i, t, s) in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, " + ", ".join(f"`{n}` string" for n in names))
    kept = MODULES[module](docs)
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert found and set(found) <= set(rows)
    assert len(found) == {simhash: len({r[0] for r in found}), mixing: len(rows)}.get(module, len(rows))
