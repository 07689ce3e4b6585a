"""Merkle manifests against a plain recursive version."""

import hashlib
import zlib

import pytest

import tripwire.llm.manifest as manifest
from tripwire.llm.queries import document_manifest


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, arity):
    """The root and each leaf's siblings, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % arity
            paths[i] += [(nodes[start:place], nodes[place + 1:start + arity])]
            at[i] = place // arity
        nodes = [_h(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


def _leaf(doc_id, source, lang, n_chars, text):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def _plain(docs):
    langs = sorted({d[2] for d in docs}, key=lambda v: (v is not None, (v or "").encode()))
    parts = [sorted((d for d in docs if d[2] == lang), key=lambda d: (d[0], _leaf(d[0], d[3], d[2], d[4], d[1]))) for lang in langs]
    trees = [_tree([_leaf(d[0], d[3], d[2], d[4], d[1]) for d in part], 2) for part in parts]
    root, upper = _tree([t[0] for t in trees], 2)
    out = []
    for part, (subroot, paths), rest in zip(parts, trees, upper):
        for d, path in zip(part, paths):
            tampered = d[4] is not None and zlib.crc32(str(d[0]).encode()) % 7 == 0
            node = _leaf(d[0], d[3], d[2], d[4] + tampered if d[4] is not None else None, d[1])
            for before, after in path + rest:
                node = _h(*before, node, *after)
            proof = _h(*[s for before, after in path + rest for s in before + after])
            out.append((d[0], _leaf(d[0], d[3], d[2], d[4], d[1]), subroot, root, proof, node, node == root))
    return sorted(out)


@pytest.mark.parametrize("block", [4, 4096])
def test_equals_a_recursive_version(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(manifest, "_BLOCK", block)
    docs = [(i * 3 % 101, f"text {i} é\n", "en", "web", i) for i in range(77)]
    docs += [(200 + i, "", "é" if i % 2 else "z", None, 0) for i in range(5)]
    docs += [(300, None, None, "web", None), (301, "one", None, "", 3), (302, "x" * 100_000, "lone", "web", 100_000)]
    docs += [(400, "same", "en", "web", 4)] * 2
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(*d, "extra") for d in docs], schema + ", leaf string").write.parquet(str(tmp_path / "documents.parquet"))
    got = document_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == _plain(docs)


@pytest.mark.parametrize("n", [0, 1, 2, 28])
def test_wider_runs_fold_to_the_root(spark, monkeypatch, n):
    monkeypatch.setattr(manifest, "_BLOCK", 9)
    leaves = spark.createDataFrame([("p", i, _h(str(i))) for i in range(n)], "part string, id int, leaf string")
    paths = manifest.merkle_paths(spark, leaves, arity=3)
    got = paths.select("root", manifest.folded(paths.leaf, paths.path).alias("again")).collect()
    assert len(got) == n
    assert {r.root for r in got} | {r.again for r in got} == ({_tree([_h(str(i)) for i in range(n)], 3)[0]} if n else set())
