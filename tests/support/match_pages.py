"""Reference implementation that parses match pages sequentially with the standard library's HTML parser."""

import re
from html.parser import HTMLParser


class Element:
    def __init__(self, tag=None, attributes=(), parent=None):
        self.tag = tag
        self.attributes = dict(attributes)
        self.parent = parent
        self.children = []

    def all(self, tag):
        descendants = []
        for child in self.children:
            if isinstance(child, Element):
                descendants += [child] * (child.tag == tag) + child.all(tag)
        return descendants

    def raw_text(self):
        parts = [
            child if isinstance(child, str) else child.raw_text()
            for child in self.children
        ]
        return "" if self.tag == "script" else "".join(parts)

    def text(self):
        return " ".join(self.raw_text().split())

    def player_links(self):
        return [
            href
            for link in self.all("a")
            if "/en/players/" in (href := link.attributes.get("href", ""))
        ]


class HtmlTreeParser(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.root = self.open = Element()
        self.feed(markup)

    def handle_starttag(self, tag, attributes):
        self.open.children.append(Element(tag, attributes, self.open))
        if tag not in ("br", "img", "meta"):
            self.open = self.open.children[-1]

    def handle_endtag(self, tag):
        self.open = self.open.parent

    def handle_data(self, data):
        self.open.children.append(data)


def extract_first_id(urls):
    id_match = urls and re.search("/([0-9a-f]{8})/", urls[0])
    return id_match[1] if id_match else None


def current_match_pages(site_pages):
    """Return the latest successful fetch of each match page, ordered oldest first."""
    fetched_pages = [
        page
        for page in site_pages
        if page["http_status"] == 200 and page["html"] is not None
    ]
    fetched_pages.sort(key=lambda page: (page["fetched_at"], page["page_id"]))
    latest_by_url = {page["url"]: page for page in fetched_pages}
    return [
        page
        for page in fetched_pages
        if latest_by_url[page["url"]] is page and page["page_kind"] == "match"
    ]


def find_notes(root):
    scoreboxes = [
        div
        for div in root.all("div")
        if "scorebox" in div.attributes.get("class", "").split()
    ]
    return scoreboxes[0].all("small") if scoreboxes else []


def classify_notes(site_pages):
    for page in current_match_pages(site_pages):
        for note_no, note in enumerate(
            find_notes(HtmlTreeParser(page["html"]).root), 1
        ):
            text = note.text()
            minute_match = re.search("[0-9]+", text)
            event_types = [
                event_type
                for keyword, event_type in [
                    ("own goal", "Own Goal"),
                    ("pen", "Penalty Goal"),
                    ("", "Goal"),
                ]
                if keyword in text.lower()
            ]
            yield {
                "page_id": page["page_id"],
                "note_no": note_no,
                "note_text": text or None,
                "event_minute": (
                    int(minute_match[0])
                    if minute_match and len(minute_match[0]) <= 9
                    else None
                ),
                "player_ext_id": extract_first_id(note.player_links()),
                "event_type": event_types[0],
            }


def _index_by_external_id(records, id_column):
    return {
        row["ext_id"]: row
        for row in sorted(records, key=lambda row: -row[id_column])
        if row["ext_id"]
    }


def parse_match_details(
    pages, tables, get_team_id=lambda player, match: player["team_id"]
):
    """Return the line-up rows and goal rows parsed from the given current match pages."""
    matches = _index_by_external_id(tables["league_matches"], "match_id")
    players = _index_by_external_id(tables["players"], "player_id")
    team_names = {
        team["team_id"]: team["team_name"].lower() for team in tables["teams"]
    }
    lineups, goals = {}, set()
    for ext_id, page in {
        extract_first_id([page["url"]]): page for page in pages
    }.items():
        match = matches.get(ext_id, {})
        team_ids = [match.get("home_team_id"), match.get("away_team_id")]
        if not set(team_ids) <= team_names.keys():
            continue
        root = HtmlTreeParser(page["html"]).root
        candidates = [
            table
            for table in root.all("table")
            if table.all("tbody") and len(table.player_links()) >= 5
        ]
        for team_id in team_ids:
            team_tables = [
                table
                for table in candidates
                if team_names[team_id] in table.parent.text().lower()
            ]
            for row_index, row in enumerate(
                team_tables[0].all("tbody")[0].all("tr") if team_tables else []
            ):
                if player := players.get(extract_first_id(row.player_links())):
                    key = {
                        "match_id": match["match_id"],
                        "player_id": player["player_id"],
                    }
                    lineup_row = lineups.setdefault(
                        tuple(key.values()), {**key, "team_id": team_id}
                    )
                    lineup_row.update(
                        is_starter=row_index < 11,
                        minutes_played=90 if row_index < 11 else 0,
                    )
        for note in find_notes(root):
            player = players.get(
                extract_first_id(note.player_links() or note.parent.player_links())
            )
            if player and get_team_id(player, match) in team_ids:
                for minute in re.findall("[^,]+? ([0-9]{1,9})['′]", note.text()):
                    goals.add(
                        (
                            match["match_id"],
                            player["player_id"],
                            int(minute),
                            get_team_id(player, match),
                        )
                    )
    return list(lineups.values()), [
        dict(zip(["match_id", "player_id", "event_minute", "team_id"], goal))
        for goal in goals
    ]
