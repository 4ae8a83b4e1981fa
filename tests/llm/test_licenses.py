"""Full licence texts and the usual notices in source files get their own names."""

from __future__ import annotations

import textwrap

from stargaze import session
from stargaze.llm import licenses


def test_every_text_and_notice_gets_its_own_name(spark):
    session.checkpoint_root(spark)
    full = [(name, text) for name, text in licenses.wordings() if "\n" in text]
    files = [(f"{name}/LICENSE", text) for name, text in full]
    files += [(f"{name}/source.c", "/*\n * A made-up program.\n *\n" + textwrap.indent(textwrap.fill(notice, 70), " * ")
               + "\n *\n * It is distributed in the hope that it will be useful.\n */\nint main() {}\n") for name, notice in licenses.NOTICES]
    found = licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(found) == len(files) >= 24
    assert {r.path: r.license for r in found} == {path: path.split("/")[0] for path, _ in files}
    assert all(r.license_path == r.path for r in found)
