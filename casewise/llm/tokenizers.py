"""Access to tokenizer files, which the library never holds itself."""

from __future__ import annotations

import os


def tokenizer_bytes(path: str | None, name: str) -> bytes:
    """The file at ``path``, or else ``name`` in the folder that TOKENIZER_DIR names.

    Read once on the driver; jobs send the content to their tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
