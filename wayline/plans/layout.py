"""Names of a deployment: topics, archive and view paths, and one checkpoint per output, all derived from
the deployment name and a root folder on shared storage."""

from __future__ import annotations

from dataclasses import dataclass

from wayline.sources.topics import Topic


@dataclass(frozen=True)
class Layout:
    root: str
    deployment: str = "site-a"
    servers: str | None = None

    def topic(self, view: str) -> Topic:
        """A topic of the deployment (``<deployment>-<view>``); offline it is a folder under the root."""
        name = f"{self.deployment}-{view}"
        return Topic(name, self.servers, None if self.servers else f"{self.root}/topics/{name}")

    @property
    def landing(self) -> str:
        return f"{self.root}/{self.deployment}/new-data"

    @property
    def archive(self) -> str:
        return f"{self.root}/{self.deployment}/archive-data"

    def view(self, name: str) -> str:
        return f"{self.root}/{self.deployment}/views/{name}"

    def store(self, name: str) -> str:
        return f"{self.root}/{self.deployment}/state/{name}"

    def checkpoint(self, output: str) -> str:
        return f"{self.root}/{self.deployment}/checkpoints/{output}"
