"""Feature specs on made-up rows: every encoder kind, saving and loading, and independence of inputs."""

import math

import pytest
from pyspark.ml import PipelineModel

from cargolens.ml.feature_spec import compile_spec, encoded_name

SPEC = {
    "weight": {"kind": "numeric_to_normalized"},
    "size": {"kind": "numeric_to_discretized", "edges": [2, 4], "output": "one_hot"},
    "year": {"kind": "categorical_int_to_encoded"},
    "month": {"kind": "categorical_str_to_encoded", "vocabulary": ["JAN", "FEB"], "output": "int"},
    "chapter": {"kind": "categorical_int_to_embedded", "size": 8},
    "code": {"kind": "categorical_str_to_embedded", "size": 16, "context": "text", "order": "sorted"},
    "text": {"kind": "text_to_embedded", "output": "multi_hot", "ngrams": 2},
}
ROWS = [
    (1, 10.0, 1.0, 2020, "FEB", 7, "b", "Red shirts"),
    (2, 20.0, 2.0, 2020, "JAN", 7, "a", "red pipes, red"),
    (3, 30.0, 9.0, 100, None, 9, "c", "red shirts"),
    (4, None, math.nan, None, "MAR", None, None, None),
    (5, math.nan, None, 3, "FEB", 8, "new", ""),
]
COLUMNS = "id int, weight double, size double, year int, month string, chapter int, code string, text string"


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def encode(model, rows, spec):
    found = model.transform(rows).collect()
    return {c: {r.id: (list(r[encoded_name(c)].slots), list(r[encoded_name(c)]["values"])) for r in found} for c in spec}


@pytest.fixture(scope="module")
def encoded(spark, rows):
    return encode(compile_spec(SPEC).fit(rows.where("id < 4")), rows, SPEC)


def test_each_kind_encodes_as_said(encoded):
    sd = math.sqrt(200 / 3)
    assert encoded["weight"] == {1: ([0], [pytest.approx(-10 / sd)]), 2: ([0], [0.0]), 3: ([0], [pytest.approx(10 / sd)]), 4: ([], []), 5: ([], [])}
    assert [encoded["size"][i][0] for i in range(1, 6)] == [[0], [1], [2], [], []]
    assert [encoded["year"][i][0] for i in range(1, 6)] == [[1], [1], [2], [0], [0]]
    assert [encoded["month"][i] for i in range(1, 6)] == [([0], [2.0]), ([0], [1.0]), ([0], [0.0]), ([0], [0.0]), ([0], [2.0])]
    # By count, then descending: red, shirts, "red shirts", "red pipes", "pipes red", pipes.
    assert [encoded["text"][i][0] for i in range(1, 6)] == [[1, 2, 3], [1, 4, 5, 6], [1, 2, 3], [], []]


def test_vectors_are_near_for_values_used_alike(encoded):
    vectors = {i: v for i, (_, v) in encoded["code"].items()}
    alike = lambda a, b: sum(x * y for x, y in zip(vectors[a], vectors[b]))
    assert len(vectors[1]) == 16 and alike(1, 3) > alike(1, 2) and vectors[4] == vectors[5]
    assert encoded["chapter"][1] == encoded["chapter"][2] != encoded["chapter"][3]


def test_saved_encoders_encode_alike_and_inputs_are_independent(spark, rows, encoded, tmp_path):
    compile_spec(SPEC).write().save(f"{tmp_path}/spec")
    fitted = type(compile_spec(SPEC)).load(f"{tmp_path}/spec").fit(rows.where("id < 4"))
    fitted.write().save(f"{tmp_path}/model")
    assert encode(PipelineModel.load(f"{tmp_path}/model"), rows, SPEC) == encoded
    fewer = {k: v for k, v in SPEC.items() if k not in ("weight", "text", "year")}
    assert encode(compile_spec(fewer).fit(rows.where("id < 4")), rows, fewer) == {k: encoded[k] for k in fewer}


@pytest.mark.parametrize("output,width", [("mean", 6), ("max", 6), ("flatten", 24), ("int", 4), ("count", None), ("tf_idf", None)])
def test_text_outputs(rows, output, width):
    spec = {"text": {"kind": "text_to_embedded", "output": output, "length": 4, **({"size": 6} if width and width > 4 else {})}}
    found = encode(compile_spec(spec).fit(rows), rows, spec)["text"]
    if width:
        assert all(len(found[i][1]) == width for i in range(1, 6)) and found[1] == found[3] != found[2]
        assert not any(found[4][1]) and not any(found[5][1])
    elif output == "count":
        assert found[2] == ([1, 3], [2.0, 1.0]) and found[4] == ([], [])
    else:
        assert found[2][1] == [pytest.approx(2 * math.log(1 + 4 / 4)), pytest.approx(math.log(1 + 4 / 2))]


@pytest.mark.parametrize("given", [{}, {"kind": "other"}, {"kind": "numeric_to_normalized", "bins": 3}, {"kind": "text_to_embedded", "output": "pool"}])
def test_faulty_specs_are_refused(given):
    with pytest.raises(ValueError):
        compile_spec({"x": given})


def test_encoders_fit_on_an_empty_table(rows):
    spec = {k: v for k, v in SPEC.items() if k != "size"} | {"size": {"kind": "numeric_to_discretized"}}
    found = encode(compile_spec(spec).fit(rows.where("false")), rows, spec)
    assert found["text"][1] == ([0], [1.0]) and found["year"][1] == ([0], [1.0]) and found["weight"][4] == ([], [])
