"""A made-up listing site served from memory, standing in for HTTP in tests."""

from dataclasses import dataclass


def listing_page(n_items: int) -> str:
    items = "".join(f'<li><a title="t" href="/p/{i}"></a><div class="pname">Item {i} Marble</div></li>'
                    for i in range(n_items))
    return f'<html><body><ul class="nav"><li>Home</li></ul><ul class="grid productlist">{items}</ul></body></html>'


@dataclass(frozen=True)
class FakeSite:
    """Answers GETs for '<base>' and '<base>/<n>' from a table of item counts per page;
    pages beyond the table are 404s, and one host always fails to connect."""

    counts: tuple[tuple[str, tuple[int, ...]], ...]

    def __call__(self, url: str):
        if "unreachable" in url:
            return None, None
        for base, pages in self.counts:
            if url == base:
                n = 1
            elif url.startswith(base + "/") and url[len(base) + 1:].isdigit():
                n = int(url[len(base) + 1:])
            else:
                continue
            if n <= len(pages):
                return 200, listing_page(pages[n - 1])
            return 404, "<html>not found</html>"
        return 404, "<html>not found</html>"
