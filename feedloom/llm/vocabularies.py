"""Locate and read pretrained tokenizer files. Only the driver reads them; executors receive their contents."""

from __future__ import annotations

import os
from pathlib import Path

from feedloom.errors import FeedloomError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A vocabulary is broadcast to every executor, so its size is limited.
MAX_FILE_BYTES = 64 << 20


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise FeedloomError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, raising an error if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise FeedloomError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()
