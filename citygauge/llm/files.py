"""Binary files on the storage that all executors share, by path or URI."""

from __future__ import annotations

from pyarrow import fs


def _at(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_file(path: str, parts: list[bytes]) -> None:
    system, name = _at(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(name) as out:
        for part in parts:
            out.write(part)


def read_file(path: str, start: int = 0, length: int | None = None) -> bytes:
    system, name = _at(path)
    with system.open_input_file(name) as source:
        return source.read_at(source.size() - start if length is None else length, start)
