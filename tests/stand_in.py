"""A stand-in for the forecast service, so that no test opens a connection."""

import io
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

from hourcast.sources.service import http_transport
from tests.builders import body

# The latitudes at which the service refuses to answer, and at which it times out.
REFUSED, SILENT = 2.0, 3.0


class FakeForecastService:
    """Answers by latitude, and notes every call in a file so that tasks can be watched."""

    def __init__(self, folder):
        self._log = log = folder / "calls.log"
        log.touch()
        answer = body(temperature_2m=[10, 11]).encode()

        def open_url(url, timeout):
            with log.open("a") as calls:
                calls.write(f"{url}&timeout={timeout}\n")
            if f"latitude={REFUSED}&" in url:
                raise HTTPError(
                    url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
                )
            if f"latitude={SILENT}&" in url:
                raise TimeoutError("timed out")
            return addinfourl(io.BytesIO(answer), {}, url, 200)

        self.transport = http_transport(
            "https://weather.invalid/v1", 2, open_url=open_url
        )

    def calls(self):
        return [
            dict(parse_qsl(urlsplit(url).query))
            for url in self._log.read_text().splitlines()
        ]
