"""A transport that plays the search service, keeping one file per document so that all tasks see the same state."""

import json
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4


@dataclass(frozen=True)
class FakeSearch:
    folder: Path
    refused_ids: tuple[str, ...] = ()
    bulk_answer: tuple[int, str] | None = None

    def documents(self, index_name: str) -> dict[str, dict]:
        return {
            file.name: json.loads(file.read_bytes())
            for file in (self.folder / index_name).glob("*")
        }

    def requests(self) -> list[bytes]:
        return [file.read_bytes() for file in (self.folder / "requests").glob("*")]

    def store(self, index_name: str, document_id: str, content: bytes = b"{}") -> None:
        (self.folder / index_name).mkdir(parents=True, exist_ok=True)
        (self.folder / index_name / document_id).write_bytes(content)

    def __call__(
        self, method: str, path: str, body: bytes, content_type: str
    ) -> tuple[int, str]:
        if path == "_bulk":
            assert content_type == "application/x-ndjson" and body.endswith(b"\n")
            self.store("requests", uuid4().hex, body)
            return self.bulk_answer or (
                200,
                json.dumps({"items": list(self._apply(body))}),
            )
        if method == "DELETE":
            return 200, "{}"
        query = json.loads(body)
        if path == "_search/scroll":
            return 200, self._page(**json.loads(query["scroll_id"]))
        part = query.get("slice", {"id": 0, "max": 1})
        ids = sorted(self.documents(path.partition("/")[0]))[part["id"] :: part["max"]]
        return 200, self._page(ids, query["size"], len(ids))

    def _apply(self, body: bytes):
        lines = iter(body.split(b"\n")[:-1])
        for line in lines:
            ((action, target),) = json.loads(line).items()
            document = next(lines) if action == "index" else None
            if target["_id"] in self.refused_ids:
                yield {
                    action: {
                        **target,
                        "status": 429,
                        "error": {"type": "busy", "reason": "try later"},
                    }
                }
                continue
            if document:
                self.store(target["_index"], target["_id"], document)
            else:
                (self.folder / target["_index"] / target["_id"]).unlink()
            yield {action: {**target, "status": 200}}

    @staticmethod
    def _page(ids: list[str], size: int, total: int) -> str:
        scroll_id = json.dumps({"ids": ids[size:], "size": size, "total": total})
        hits = [{"_id": document_id} for document_id in ids[:size]]
        return json.dumps(
            {"_scroll_id": scroll_id, "hits": {"total": {"value": total}, "hits": hits}}
        )
