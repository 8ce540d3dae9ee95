"""Extended-XYZ frames, their audit and their structures against plain Python."""

import os
import re

import numpy as np
import pytest

from crystalsieve import queries as q
from crystalsieve.sources.tables import read_table


def number(text):
    return float(text) if text is not None and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


def plain_frames(content):
    lines = [x for x in content.decode("utf-8", "replace").replace("\r", "").split("\n") if x.strip(" ")]
    frames, at = [], 0
    while at < len(lines):
        if not re.fullmatch(r"\s*\d+\s*", lines[at]):
            at += 1
            continue
        n, header = int(lines[at]), lines[at + 1] if at + 1 < len(lines) else ""
        found = lambda pattern: (re.search(pattern, header) or [None, ""])[1]
        lattice = [number(x) for x in found('Lattice="([^"]*)"').split()]
        pbc = [x.upper() in ("T", "TRUE") for x in found('pbc="([^"]*)"').split()] or [True] * 3
        parts, offset, start = found(r"Properties=(\S+)").split(":"), {}, 0
        for name, _, count in zip(parts[::3], parts[1::3], parts[2::3]):
            offset[name] = start
            start += int(count)
        rows = [line.split() for line in lines[at + 2:at + 2 + n]]
        cell = lambda row, i: row[i] if i < len(row) else None
        atoms = [(cell(r, offset["species"]), *[number(cell(r, offset["pos"] + k)) for k in range(3)]) for r in rows] if "pos" in offset else []
        ok = len(lattice) == 9 and None not in lattice and len(rows) == n and len(atoms) == n and all(None not in a for a in atoms)
        frames.append((n, len(rows), lattice, pbc, ok, "forces" in offset, atoms))
        at += 2 + n
    return frames


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frames_equal_plain_python(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    files = {r["path"]: plain_frames(bytes(r["content"])) for r in read_table(spark, data, "xyz_files").collect()}
    rows = q.parse_frames(spark, data).collect()
    want = {(p, i): f[:5] for p, frames in files.items() for i, f in enumerate(frames or [(None, 0, None, None, False)])}
    assert {(r["path"], r["frame"]) for r in rows} == set(want) and len(rows) == len(want)
    for r in rows:
        n, n_read, lattice, pbc, ok = want[r["path"], r["frame"]]
        assert (r["n_declared"], r["n_read"], r["ok"]) == (n, n_read, ok)
        assert n is None or (r["lattice"], r["pbc"]) == (lattice, pbc)

    for r in q.xyz_frame_audit(spark, data).collect():
        frames = files[r["path"]]
        assert tuple(r)[1:] == (len(frames), sum(f[4] for f in frames), sum(f[1] < f[0] for f in frames), any(f[5] for f in frames),
                                bool(frames) and all(f[3] == [True] * 3 for f in frames))

    sites = {}
    for r in q.frames_to_structures(spark, data).orderBy("pos").collect():
        sites.setdefault((r["path"], r["frame"]), []).append(r)
    assert {(p, i) for p, frames in files.items() for i, f in enumerate(frames) if f[4] and f[6]} == set(sites)
    for (path, frame), found in sites.items():
        _, _, lattice, _, _, _, atoms = files[path][frame]
        cell, seen = np.array(lattice).reshape(3, 3), {}
        assert [found[0][c] for c in "abc"] == pytest.approx(np.linalg.norm(cell, axis=1))
        angle = lambda u, v: np.degrees(np.arccos(u @ v / np.linalg.norm(u) / np.linalg.norm(v)))
        assert [found[0][c] for c in ("alpha", "beta", "gamma")] == pytest.approx([angle(cell[1], cell[2]), angle(cell[0], cell[2]), angle(cell[0], cell[1])])
        for r, (element, *xyz) in zip(found, atoms, strict=True):
            seen[element] = seen.get(element, 0) + 1
            apart = np.abs(np.array([r["x"], r["y"], r["z"]]) - np.array(xyz) @ np.linalg.inv(cell)) % 1
            assert (r["element"], r["label"]) == (element, f"{element}{seen[element]}") and np.minimum(apart, 1 - apart).max() < 1e-8
