"""Brute-force reference implementations that compute each built-in query's expected rows for a data directory."""

import hashlib
import itertools
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.brute_force import files, text
from tests.brute_force.text import (
    clean,
    find_connected_components,
    group_by,
    match,
    score,
    tokens,
    total,
)


class ReferenceQueries:
    """Expected query results. Each query has a method of the same name that produces tuples in its column order."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.records = self.table("supplier_records")
        self.ledger, self.approved = self.table("ledger_payees"), self.table(
            "approved_suppliers"
        )
        for row in self.records + self.ledger + self.approved:
            row.name = resolve_cleaned_name(
                getattr(row, "normalized_name", None), row.supplier_name
            )
        self.by_id = {record.i: record for record in self.records}
        self.by_name = by_name(self.records)
        self.choices = by_name(self.approved)
        self.exported = sorted(self.table("pair_exports"), key=lambda row: row.row_no)
        empty_checkpoint = SimpleNamespace(last_processed_id=None, saved_at=None)
        self.checkpoint = max(
            self.table("processing_status"),
            key=lambda row: row.id,
            default=empty_checkpoint,
        )

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    # Shared intermediate results

    @cached_property
    def near(self):
        names = {row.name for row in self.records + self.ledger + self.approved} | set(
            self.corrected_names.values()
        )
        return text.neighbours(names - {None}, 70)

    def similar(self, name, candidates, threshold=85):
        scores = self.near.get(name, {})
        return {
            other: value
            for other, value in scores.items()
            if value >= threshold and other in candidates
        }

    def name_pairs(self, threshold=85):
        return [
            (a, b, value)
            for a in self.by_name
            for b, value in self.similar(a, self.by_name, threshold).items()
            if a < b
        ]

    def ranked_choices(self, name, threshold=85):
        matches = self.similar(name, self.choices, threshold).items()
        return sorted(
            ((value, row) for other, value in matches for row in self.choices[other]),
            key=by_score_then_id,
        )

    def matches_of(self, records):
        return match(
            [(record.i, record.name, record.source) for record in records], self.near
        )

    def is_new(self, i):
        return (
            self.checkpoint.last_processed_id is None
            or i > self.checkpoint.last_processed_id
        )

    def clusters_of(self, records):
        groups = {name: rows for name, rows in by_name(records).items() if tokens(name)}
        components = find_connected_components(
            {name: self.similar(name, groups) for name in groups}
        )
        singletons = [[record] for record in records if record.name not in groups]
        return [
            [record for name in names for record in groups[name]]
            for names in components
        ] + singletons

    @cached_property
    def updates(self):
        valid_updates = [
            update for update in self.table("name_updates") if update.i in self.by_id
        ]
        return group_by(
            sorted(valid_updates, key=lambda update: update.update_id),
            lambda update: update.i,
        )

    @cached_property
    def corrected_names(self):
        return {
            i: resolve_cleaned_name(
                log[-1].normalized_name, self.by_id[i].supplier_name
            )
            for i, log in self.updates.items()
        }

    @cached_property
    def labelled(self):
        names = {
            record.i: record.name for record in self.records if record.name is not None
        }
        return [
            (names[a], names[b], status == "approved")
            for a, b, status, *_ in self.merge_review_decisions()
            if status != "pending" and a in names and b in names
        ]

    @cached_property
    def files(self):
        return files.stage_deliveries(self.table("landing_files"))

    @cached_property
    def staged(self):
        return [file for file in self.files if file.status == "staged"]

    # File ingestion

    def profile_files(self):
        return [
            (
                file.file_id,
                file.path,
                len(file.content),
                "xlsx" if file.path.endswith(".xlsx") else "csv",
                files.detect_encoding(file),
            )
            for file in self.files
        ]

    def cells(self, of_workbooks):
        for file in self.files:
            if file.path.endswith(".xlsx") == of_workbooks:
                for row_no, row in enumerate(file.rows, 1):
                    yield from (
                        (file.file_id, row_no, col_no, *pair)
                        for col_no, pair in enumerate(zip(file.header, row), 1)
                    )

    def csv_scan(self):
        return self.cells(of_workbooks=False)

    def xlsx_scan(self):
        return self.cells(of_workbooks=True)

    def map_file_headers(self):
        for file in self.files:
            for col_no, (header, name) in enumerate(zip(file.header, file.names), 1):
                yield file.file_id, col_no, header, name, file.names.count(name) > 1

    def staging_manifest(self):
        for file in self.files:
            shape = (
                (None, None)
                if file.status == "unreadable"
                else (len(file.header), len(file.rows))
            )
            yield file.file_id, file.table_name, file.status, *shape

    def stage_files(self):
        return [
            (file.file_id, row_no, file.table_name, *cells)
            for file in self.staged
            for row_no, *cells in files.staged_rows(file)
        ]

    def stream_stage_files(self):
        for file in self.files:
            if file.status in ("staged", "name_taken"):
                for row_no, i, source, name, _ in files.staged_rows(file):
                    yield file.file_id, row_no, file.customer, file.project, i, source, name, clean(
                        name
                    ) or None

    def stage_and_match_files(self):
        for file in self.staged:
            records = {}
            for _, i, source, name, _ in files.staged_rows(file):
                if (record_id := text.parse_id(i)[0]) is not None:
                    records.setdefault(
                        record_id, (record_id, clean(name) or None, source)
                    )
            neighbours = text.neighbours(
                {name for _, name, _ in records.values() if name}, 85
            )
            yield from (
                (file.file_id, file.table_name, *pair)
                for pair in match(records.values(), neighbours)
            )

    def merge_redelivered_files(self):
        sorted_files = sorted(
            self.staged, key=lambda file: (file.received_at, file.file_id)
        )
        for path, versions in group_by(sorted_files, lambda file: file.path).items():
            rows = [
                (*row[1:4], file.file_id)
                for file in versions
                for row in files.staged_rows(file)
                if row[1] is not None
            ]
            for history in group_by(rows, lambda row: row[0]).values():
                yield path, *history[-1], len({row[3] for row in history}), history[-1][
                    3
                ] == versions[-1].file_id

    def match_across_deliveries(self):
        customers = {file.file_id: file.customer for file in self.files}
        current_rows = [row for row in self.merge_redelivered_files() if row[6]]
        for customer, rows in group_by(
            current_rows, lambda row: customers[row[4]]
        ).items():
            records = [
                ((path, i), clean(name) or None, source)
                for path, i, source, name, *_ in rows
            ]
            neighbours = text.neighbours({name for _, name, _ in records if name}, 85)
            yield from (
                (customer, *key_a, *key_b, *rest)
                for key_a, key_b, *rest in match(records, neighbours)
            )

    def versions(self):
        return group_by(
            sorted(self.staged, key=lambda file: (file.received_at, file.file_id)),
            lambda file: file.path,
        )

    def standardize_deliveries(self):
        latest_files = [versions[-1] for versions in self.versions().values()]
        for customer, customer_files in group_by(
            latest_files, lambda file: file.customer
        ).items():
            rows = [
                (file.file_id, row_no, customer, *cells)
                for file in customer_files
                for row_no, *cells in files.staged_rows(file)
            ]
            rows_by_name = group_by(rows, lambda row: clean(row[5]))
            yield from (
                (*row, None, None, None, None) for row in rows_by_name.pop("", [])
            )
            for names in find_connected_components(text.neighbours(rows_by_name, 85)):
                canonical = min(
                    names,
                    key=lambda name: (
                        -len(rows_by_name[name]),
                        len(tokens(name)),
                        len(name),
                        name,
                    ),
                )
                members = [(*row, name) for name in names for row in rows_by_name[name]]
                yield from (
                    (*row, canonical, len(members), len({row[0] for row in members}))
                    for row in members
                )

    def delivery_history(self):
        for path, versions in self.versions().items():
            snapshots = [
                {i: (source, name) for _, i, source, name, _ in files.staged_rows(file)}
                for file in versions
            ]
            deliveries = [
                *[(file.file_id, file.received_at) for file in versions],
                (None, None),
            ]
            for i in set().union(*snapshots) - {None}:
                for row, run in itertools.groupby(
                    range(len(snapshots)), lambda version: snapshots[version].get(i)
                ):
                    start, end = (run := list(run))[0], run[-1] + 1
                    previous = snapshots[start - 1].get(i) if start else None
                    close_reason = (
                        None
                        if end == len(snapshots)
                        else "changed" if i in snapshots[end] else "removed"
                    )
                    if row:
                        names = clean(row[1]), clean(previous[1] if previous else "")
                        open_reason = "changed" if previous else "added"
                        change_fields = (
                            *deliveries[end],
                            open_reason,
                            close_reason,
                            score(*names) if all(names) else None,
                        )
                        yield path, i, deliveries[start][0], *row, deliveries[start][
                            1
                        ], *change_fields

    def validate_staged_ids(self):
        id_counts = Counter(
            (row.set_id, text.parse_id(row.i)[0]) for row in self.ledger
        )
        for row in self.ledger:
            parsed_id, error = text.parse_id(row.i)
            status = error or (
                "repeated" if id_counts[row.set_id, parsed_id] > 1 else "ok"
            )
            yield row.set_id, row.i, row.source, row.supplier_name, parsed_id, status

    # Cleaning

    def normalize_names(self):
        return [
            (row.i, row.supplier_name, clean(row.supplier_name)) for row in self.records
        ]

    def backfill_normalized(self):
        return [
            (row.i, row.supplier_name, row.name, row.name != row.normalized_name)
            for row in self.records
        ]

    def apply_name_updates(self):
        for row in self.records:
            latest = self.updates.get(row.i, [row])[-1]
            yield row.i, row.supplier_name, latest.normalized_name, getattr(
                latest, "update_id", None
            )

    def stream_name_updates(self):
        for i, log in self.updates.items():
            count = len({update.update_id for update in log})
            yield i, self.by_id[i].normalized_name, log[-1].normalized_name, log[
                -1
            ].update_id, count

    def export_cleaned_csv(self):
        for row in self.records:
            yield row.i, *[
                cell or None
                for cell in (
                    row.source,
                    row.supplier_name,
                    row.category,
                    row.spend,
                    row.name,
                )
            ]

    def strip_name_details(self):
        detail_terms = {clean(row.term) for row in self.table("detail_terms")}
        for name, rows in self.by_name.items():
            core_tokens = [
                token for token in tokens(name) if token not in detail_terms
            ] or tokens(name)
            yield name, len(rows), " ".join(core_tokens), len(tokens(name)) - len(
                core_tokens
            )

    # Scoring

    def scored_exports(self, scorer):
        pairs = {(row.source_string, row.matched_string) for row in self.exported}
        return [(*pair, scorer(*pair)) for pair in pairs if None not in pair]

    def token_sort_scores(self):
        return self.scored_exports(text.sort_score)

    def token_set_scores(self):
        return self.scored_exports(text.set_score)

    def partial_scores(self):
        return self.scored_exports(text.partial_score)

    def weighted_scores(self):
        return [
            (a, b, value, value >= 85) for a, b, value in self.scored_exports(score)
        ]

    # Matching

    def match_suppliers(self):
        return self.matches_of(self.records)

    def match_suppliers_batched(self, batch_size=200_000):
        batches = itertools.batched(
            sorted(self.records, key=lambda row: row.i), batch_size
        )
        return [
            (batch_no, *pair)
            for batch_no, batch in enumerate(batches)
            for pair in self.matches_of(batch)
        ]

    def match_progress_log(self):
        count = len(self.records)
        batch_size = math.ceil(len(self.records) / 5) or 1
        pair_counts = Counter(
            batch_no for batch_no, *_ in self.match_suppliers_batched(batch_size)
        )
        for batch_no, ids in enumerate(
            itertools.batched(sorted(self.by_id), batch_size)
        ):
            processed = batch_no * batch_size + len(ids)
            cumulative_pairs = sum(pair_counts[n] for n in range(batch_no + 1))
            yield batch_no, ids[
                -1
            ], processed, count, 100 * processed / count, pair_counts[
                batch_no
            ], cumulative_pairs

    def rerun_with_new_settings(self):
        verdicts = {
            (a, b): status for a, b, status, *_ in self.merge_review_decisions()
        }
        first_run = [
            pair[1:]
            for pair in self.match_suppliers_batched(
                math.ceil(len(self.records) / 5) or 1
            )
        ]
        second_run = set(
            match(
                [(row.i, row.name, row.source) for row in self.records], self.near, 92.5
            )
        )
        yield from (
            (*pair[:6], verdicts.get(pair[:2], "pending"), 1, pair in second_run)
            for pair in first_run
        )
        yield from ((*pair, 2, True) for pair in second_run - set(first_run))

    def match_new_records(self):
        return [pair for pair in self.match_suppliers() if self.is_new(pair[1])]

    def match_within_source(self):
        return [
            pair
            for block in group_by(self.records, lambda row: row.source).values()
            for pair in self.matches_of(block)
        ]

    def match_catalog_names(self):
        parts = [
            (row.p_partkey, clean(row.p_name) or None, row.p_brand)
            for row in self.table("part")
        ]
        return match(parts, text.neighbours({name for _, name, _ in parts if name}, 85))

    def rematch_after_updates(self):
        corrected = [
            (row.i, self.corrected_names.get(row.i, row.name), row.source)
            for row in self.records
        ]
        before, after = (
            {pair[:2]: pair[2:5] for pair in run}
            for run in (self.match_suppliers(), match(corrected, self.near))
        )
        for key in before | after:
            old, new = before.get(key), after.get(key)
            if old != new:
                yield *key, (
                    "changed" if old and new else "added" if new else "removed"
                ), old and old[2], new and new[2]

    def joined_view(self):
        return self.view_of(self.match_suppliers(), {})

    def live_review_view(self):
        name_overrides = {i: log[-1].normalized_name for i, log in self.updates.items()}
        return self.view_of(self.apply_review_verdicts(), name_overrides)

    def view_of(self, pairs, name_overrides):
        matches = group_by(pairs, lambda pair: pair[0])
        for row in self.records:
            name = name_overrides.get(row.i, row.name)
            fields = (
                row.i,
                row.source,
                row.supplier_name,
                row.category,
                row.spend,
                name,
                row.matched,
                row.loaded_at,
            )
            yield from (
                (*fields, pair[3], pair[4], pair[6])
                for pair in matches.get(row.i, [[None] * 7])
            )

    def match_summary(self):
        pairs = self.match_suppliers()
        paired_ids = {i for pair in pairs for i in pair[:2]}
        counts = Counter(row.i in paired_ids or row.matched for row in self.records)
        last_id = max(self.by_id, default=None)
        yield counts.total(), counts[True], counts.total() - counts[True], counts[
            False
        ], len(pairs), last_id

    def progress_report(self):
        count = len(self.records)
        unnormalized_count = sum(row.normalized_name is None for row in self.records)
        for status in self.table("processing_status"):
            cursor = status.last_processed_id
            processed = [
                row for row in self.records if cursor is not None and row.i <= cursor
            ]
            late_count = sum(
                is_after(row.loaded_at, status.saved_at) for row in processed
            )
            yield status.id, cursor, count, len(processed), (
                100 * len(processed) / count if count else None
            ), unnormalized_count, late_count

    def next_batch(self, batch_size=200_000):
        ids = sorted(filter(self.is_new, self.by_id))[:batch_size]
        return [
            (i, position, self.by_id[i].name, self.by_id[i].source)
            for position, i in enumerate(ids)
        ]

    def stream_load_progress(self):
        seen = {None}
        dated_rows = [row for row in self.records if row.loaded_at]
        for day, rows in sorted(
            group_by(dated_rows, lambda row: row.loaded_at.date()).items()
        ):
            names = [row.name for row in rows]
            yield day, len(rows), names.count(None), len(set(names) - seen), max(
                row.i for row in rows
            )
            seen.update(names)

    # Name similarity

    def stream_match_names(self):
        return self.name_pairs()

    def similar_name_pairs(self):
        return [
            (a, b, value, len(self.by_name[a]), len(self.by_name[b]))
            for a, b, value in self.name_pairs()
        ]

    def top_k_matches(self, k=5, threshold=85):
        for name in self.by_name:
            scores = self.similar(name, self.by_name, threshold)
            ranked = sorted(
                scores.keys() - {name}, key=lambda other: (-scores[other], other)
            )
            top_matches = [
                (other, scores[other], rank) for rank, other in enumerate(ranked[:k], 1)
            ]
            yield from (
                (name, *fields) for fields in top_matches or [(None, None, None)]
            )

    @cached_property
    def holders(self):
        return Counter(token for name in self.by_name for token in set(tokens(name)))

    def rare_token_matches(self, max_frequency=50):
        for a, b, value in self.name_pairs():
            if rare_count := sum(
                self.holders[token] <= max_frequency
                for token in set(tokens(a)) & set(tokens(b))
            ):
                yield a, b, value, rare_count

    def rarity_weighted_scores(self):
        def sum_idf(token_set):
            return sum(
                math.log(1 + len(self.by_name) / self.holders[token])
                for token in token_set
            )

        for a, b, value in self.name_pairs():
            yield a, b, value, sum_idf(set(tokens(a)) & set(tokens(b))) / sum_idf(
                set(tokens(a) + tokens(b))
            )

    def common_name_tokens(self):
        postings = [
            (token, name)
            for name in self.by_name
            for token in set(tokens(name))
            if self.holders[token] > 1
        ]
        for token, token_postings in group_by(
            postings, lambda posting: posting[0]
        ).items():
            record_count = sum(len(self.by_name[name]) for _, name in token_postings)
            suffix_count = sum(tokens(name)[-1] == token for _, name in token_postings)
            yield token, len(token_postings), record_count, suffix_count, len(
                token_postings
            ) / len(self.by_name)

    def exact_duplicate_groups(self):
        for name, rows in self.by_name.items():
            if name and len(rows) > 1:
                spellings, spends = {row.supplier_name for row in rows} - {None}, [
                    row.spend for row in rows
                ]
                invalid_count = sum(
                    text.parse_amount(spend) is None for spend in spends
                )
                yield name, len(rows), get_min_id(rows), len(spellings), total(
                    spends
                ), invalid_count

    def duplicate_spend_lines(self):
        return repeats_among(self.records, 85, timedelta(hours=168))

    def source_overlap(self):
        by_source = group_by(
            [row for row in self.records if row.name and row.source is not None],
            lambda row: row.source,
        )
        names = {
            source: {row.name for row in rows} for source, rows in by_source.items()
        }
        for a, b in itertools.permutations(names, 2):
            fuzzy_overlap = [
                name
                for name in names[a]
                if name in names[b] or self.similar(name, names[b])
            ]
            yield a, b, len(names[a]), len(names[a] & names[b]), len(fuzzy_overlap)

    def threshold_sweep(self):
        exact_count = sum(
            math.comb(len(rows), 2)
            for name, rows in self.by_name.items()
            if tokens(name)
        )
        for threshold in range(80, 101):
            pairs = self.name_pairs(threshold)
            fuzzy_count = sum(
                len(self.by_name[a]) * len(self.by_name[b]) for a, b, _ in pairs
            )
            yield threshold, len(pairs), len(
                {name for pair in pairs for name in pair[:2]}
            ), exact_count + fuzzy_count

    def limit_loss_audit(self):
        match_counts = Counter(pair[2] for pair in self.match_suppliers())
        for name, rows in self.by_name.items():
            ids = sorted(
                row.i
                for other in self.similar(name, self.by_name)
                for row in self.by_name[other]
            )
            uncapped_count = sum(len(ids) - bisect_right(ids, row.i) for row in rows)
            if uncapped_count > match_counts[name]:
                yield name, len(rows), uncapped_count, match_counts[
                    name
                ], uncapped_count - match_counts[name]

    # Lookups

    def fuzzy_join(self):
        for name, rows in self.by_name.items():
            for rank, (value, choice) in enumerate(
                self.ranked_choices(name, 80)[:100], 1
            ):
                yield from (
                    (
                        row.i,
                        choice.approved_id,
                        name,
                        choice.name,
                        value,
                        row.source,
                        rank,
                    )
                    for row in rows
                )

    def best_approved_match(self):
        for row in self.ledger:
            ranked = self.ranked_choices(row.name)
            best = (
                (ranked[0][1].approved_id, ranked[0][1].supplier_name, ranked[0][0])
                if ranked
                else [None] * 3
            )
            yield row.set_id, row.i, row.supplier_name, *best, (
                ranked[1][0] if ranked[1:] else None
            ), len(ranked)

    def stream_approved_lookup(self):
        for name, rows in group_by(self.records, lambda row: row.name).items():
            ranked = [
                (choice.approved_id, value)
                for value, choice in self.ranked_choices(name)
            ] or [(None, None)]
            yield from ((row.i, name, *ranked[0]) for row in rows)

    def unapproved_spend(self):
        for key, rows in group_by(
            self.records, lambda row: (row.source, row.category)
        ).items():
            unapproved = [
                row.spend
                for row in rows
                if row.name is not None and not self.similar(row.name, self.choices)
            ]
            unnamed_count = sum(row.name is None for row in rows)
            yield *key, len(rows), unnamed_count, len(unapproved), total(
                row.spend for row in rows
            ), total(unapproved)

    def screen_new_records(self):
        def classify_arrival(row):
            is_late = is_after(row.loaded_at, self.checkpoint.saved_at)
            return "beyond" if self.is_new(row.i) else "late" if is_late else None

        known_ids = {
            name: get_min_id(rows)
            for name, rows in by_name(
                row for row in self.records if not classify_arrival(row)
            ).items()
        }
        for row in filter(classify_arrival, self.records):
            matches = [
                (-value, known_ids[name], name, value)
                for name, value in self.similar(row.name, known_ids).items()
            ]
            yield row.i, classify_arrival(row), row.name, *min(
                matches, default=[None] * 4
            )[1:]

    def link_ledger_to_records(self):
        def find_best_match(name, candidates):
            scores = self.similar(name, candidates)
            return min(
                scores,
                key=lambda other: (-scores[other], other != name, other),
                default=None,
            )

        ledger_names = by_name(self.ledger)
        for name in ledger_names:
            best_match = find_best_match(name, self.by_name)
            if find_best_match(best_match, ledger_names) == name:
                yield name, best_match, self.near[name][best_match]

    def duplicate_ledger_payees(self):
        matches_by_key = defaultdict(list)
        for set_id, rows in group_by(
            [row for row in self.ledger if row.i], lambda row: row.set_id
        ).items():
            names = by_name(rows) if set_id is not None else {}
            for a in names:
                for b, value in self.similar(a, names).items():
                    for left, right in itertools.product(names[a], names[b]):
                        if left.i < right.i:
                            matches_by_key[set_id, left.i, right.i].append(
                                (-value, a, b, value)
                            )
        return [(*key, *min(matches)[1:]) for key, matches in matches_by_key.items()]

    # Supplier clustering

    def supplier_clusters(self):
        for rows in self.clusters_of(self.records):
            cluster = (get_min_id(rows), len(rows))
            yield from ((row.i, *cluster) for row in rows)

    def build_supplier_master(self):
        for rows in self.clusters_of(self.records):
            if tokens(rows[0].name or ""):
                name_counts = Counter(row.name for row in rows)
                canonical = min(
                    name_counts,
                    key=lambda name: (
                        -name_counts[name],
                        len(tokens(name)),
                        len(name),
                        name,
                    ),
                )
                spellings = Counter(
                    row.supplier_name
                    for row in self.by_name[canonical]
                    if row.supplier_name is not None
                )
                display_name = min(
                    spellings, key=lambda name: (-spellings[name], name), default=None
                )
                sources = {row.source for row in rows} - {None}
                spend = total(row.spend for row in rows)
                yield get_min_id(rows), canonical, display_name, len(rows), len(
                    name_counts
                ), len(sources), spend

    def update_clusters(self):
        old_clusters = self.clusters_of(
            [row for row in self.records if not self.is_new(row.i)]
        )
        old_ids = {get_min_id(rows) for rows in old_clusters}
        for rows in self.clusters_of(self.records):
            if new_count := sum(self.is_new(row.i) for row in rows):
                parent_ids = sorted(row.i for row in rows if row.i in old_ids)
                yield get_min_id(rows), ["new", "grown", "merged"][
                    min(len(parent_ids), 2)
                ], new_count, len(rows) - new_count, parent_ids

    def consolidated_spend(self):
        ledger = by_name(
            {tuple(vars(row).values()): row for row in self.ledger}.values()
        )
        all_names = {
            name for name in [*self.by_name, *ledger, *self.choices] if tokens(name)
        }
        for names in find_connected_components(
            {name: self.similar(name, all_names) for name in all_names}
        ):
            spends = [row.spend for name in names for row in self.by_name.get(name, [])]
            payments = [
                row.payment_amount for name in names for row in ledger.get(name, [])
            ]
            approved_id = min(
                (
                    row.approved_id
                    for name in names
                    for row in self.choices.get(name, [])
                ),
                default=None,
            )
            if spends or payments:
                yield min(names), len(names), len(spends), len(payments), total(
                    spends
                ), total(payments), approved_id

    def leader_clusters(self):
        leaders = {}
        for name in sorted(
            self.by_name, key=lambda name: (-len(self.by_name[name]), name)
        ):
            scores = self.similar(name, leaders)
            leader = min(
                scores, key=lambda other: (-scores[other], leaders[other]), default=name
            )
            leaders.setdefault(leader, len(leaders))
            yield name, len(self.by_name[name]), leader, scores.get(leader)

    def cluster_bridge_links(self):
        graph = {name: set(self.similar(name, self.by_name)) for name in self.by_name}
        for a, b, value in self.name_pairs():
            sides = [
                text.compute_hop_distances(
                    node, graph | {a: graph[a] - {b}, b: graph[b] - {a}}
                )
                for node in (a, b)
            ]
            if b not in sides[0]:
                rows_a, rows_b = (
                    [row for name in side for row in self.by_name[name]]
                    for side in sides
                )
                yield a, b, value, get_min_id(rows_a + rows_b), len(sides[0]), len(
                    rows_a
                ), len(sides[1]), len(rows_b)

    def cluster_drift_audit(self):
        graph = {name: self.similar(name, self.by_name) for name in self.by_name}
        for cluster_id, canonical, _, _, name_count, *_ in self.build_supplier_master():
            if name_count > 1:
                for name, hops in text.compute_hop_distances(canonical, graph).items():
                    yield name, cluster_id, canonical, hops, score(name, canonical)

    # Name suggestions

    def suggestion_requests(self):
        """Yield the expected request rows, omitting the free-text column."""
        for (a, b), rows in group_by(self.exported, pair_of).items():
            if a or b:
                first = rows[0]
                values = (
                    first.similarity_score or "1.0",
                    first.source or "unknown",
                    first.new_name or a or b,
                )
                yield first.row_no, len(rows), a or b, b or a, *values

    def suggest_names(self):
        return [
            (*pair, name)
            for pair, name in suggestions(
                [pair_of(row) for row in self.exported]
            ).items()
        ]

    def resolve_rename_chains(self):
        preference_key = make_name_preference_key(
            [pair_of(row) for row in self.exported]
        )
        rename_targets = defaultdict(set)
        for a, b, suggested in self.suggest_names():
            if a != b and tokens(a or "") and tokens(b or ""):
                rename_targets[b if suggested == a else a].add(suggested)
        for name, targets in rename_targets.items():
            chain = [name]
            while chain[-1] in rename_targets:
                chain.append(min(rename_targets[chain[-1]], key=preference_key))
            yield name, chain[1], chain[-1], len(chain) - 1, len(targets)

    def match_and_name_suppliers(self):
        matches = sorted(self.match_suppliers(), key=lambda pair: pair[:2])
        suggested = suggestions([pair[2:4] for pair in matches])
        for names, rows in group_by(matches, lambda pair: pair[2:4]).items():
            yield *names, len(rows), *rows[0][:2], *rows[0][4:6], suggested[names]

    # Review

    def merge_review_decisions(self):
        history = defaultdict(dict)
        for row in self.table("review_decisions"):
            status = (row.validation_status or "").strip(" ").lower()
            pair = tuple(sorted({row.source_id, row.matched_id}))
            if status in ("approved", "rejected", "pending") and len(pair) == 2:
                history[pair][row.decision_id] = (status, row.reviewer)
        return [
            (*pair, *log[max(log)], max(log), len(log)) for pair, log in history.items()
        ]

    def apply_review_verdicts(self):
        verdicts = {
            (a, b): status for a, b, status, *_ in self.merge_review_decisions()
        }
        return [
            (*pair[:6], verdicts.get(pair[:2], "pending"))
            for pair in self.match_suppliers()
        ]

    def review_queue(self):
        reviewed = {frozenset((a, b)) for a, b, _ in self.labelled}
        queue = []
        for a, b, value in self.name_pairs():
            if frozenset((a, b)) not in reviewed:
                rows = self.by_name[a] + self.by_name[b]
                queue.append((a, b, value, len(rows), total(row.spend for row in rows)))
        return [
            (*row, rank)
            for rank, row in enumerate(
                sorted(queue, key=lambda row: (-row[4], -row[2], *row[:2])), 1
            )
        ]

    def review_sample(self):
        for band, pairs in group_by(
            self.name_pairs(), lambda pair: int(pair[2] // 5 * 5)
        ).items():
            sample = sorted(
                pairs,
                key=lambda pair: (
                    hashlib.sha256("|".join(pair[:2]).encode()).digest(),
                    pair,
                ),
            )[:50]
            yield from ((*pair, band, len(pairs)) for pair in sample)

    def reviewed_groups(self):
        graphs = {
            "approved": defaultdict(set),
            "rejected": defaultdict(set),
            "pending": defaultdict(set),
        }
        for a, b, status, *_ in self.merge_review_decisions():
            if a in self.by_id and b in self.by_id:
                graphs[status][a].add(b)
                graphs[status][b].add(a)
        for group in find_connected_components(graphs["approved"]):
            approvals, rejections = (
                sum(len(graphs[status][i] & group) for i in group) // 2
                for status in ("approved", "rejected")
            )
            yield min(group), len(group), approvals, rejections, rejections > 0

    def split_conflicting_groups(self):
        pairs = defaultdict(list)
        for a, b, status, *_ in sorted(
            self.merge_review_decisions(), key=lambda verdict: -verdict[4]
        ):
            if a in self.by_id and b in self.by_id:
                pairs[status].append((a, b))
        group_ids = {
            i: min(group)
            for group in cluster_with_vetoes(pairs["approved"], [])
            for i in group
        }
        subgroups = cluster_with_vetoes(pairs["approved"], pairs["rejected"])
        return [
            (i, group_ids[i], min(subgroup), len(subgroup))
            for subgroup in subgroups
            for i in subgroup
        ]

    def review_precision_by_score(self):
        banded = [
            (int(score(a, b) // 5 * 5), approved) for a, b, approved in self.labelled
        ]
        total_approved = sum(approved for _, approved in banded)
        for band in {band for band, _ in banded}:
            labels = [approved for other_band, approved in banded if other_band >= band]
            recall = sum(labels) / total_approved if total_approved else None
            yield band, banded.count((band, True)), banded.count((band, False)), sum(
                labels
            ) / len(labels), recall

    def tune_score_weights(self):
        component_scores = [
            (
                text.sort_score(a, b),
                text.set_score(a, b),
                text.partial_score(a, b),
                label,
            )
            for a, b, label in self.labelled
        ]
        for weights in itertools.product(range(11), repeat=3):
            if sum(weights) == 10:
                w_sort, w_set, w_partial = weights
                score_counts = Counter(
                    (
                        int(round((w_sort * x + w_set * y + w_partial * z) / 10, 6)),
                        label,
                    )
                    for x, y, z, label in component_scores
                )
                results = []
                for threshold in range(50, 101):
                    confusion = Counter()
                    for (weighted_score, label), count in score_counts.items():
                        confusion[weighted_score >= threshold, label] += count
                    tp = confusion[True, True]
                    fp = confusion[True, False]
                    fn = confusion[False, True]
                    results.append(
                        (
                            threshold,
                            tp,
                            fp,
                            fn,
                            2 * tp / (2 * tp + fp + fn) if tp else 0.0,
                        )
                    )
                yield *weights, *max(results, key=lambda result: (result[4], result[0]))

    def learn_token_aliases(self):
        evidence = defaultdict(list)
        for name_a, name_b, approved in self.labelled:
            a = frozenset(tokens(name_a))
            b = frozenset(tokens(name_b))
            if a & b and len(a - b) == len(b - a) == 1:
                evidence[tuple(sorted(a ^ b))].append((approved, a & b))
        for pair, examples in evidence.items():
            contexts = [context for approved, context in examples if approved]
            if len(contexts) > 1:
                yield *pair, len(contexts), len(examples) - len(contexts), len(
                    set(contexts)
                ), len(contexts) / len(examples)


def resolve_cleaned_name(normalized_name, raw_name):
    return normalized_name if normalized_name is not None else clean(raw_name) or None


def by_name(rows):
    return group_by([row for row in rows if row.name is not None], lambda row: row.name)


def get_min_id(rows):
    return min(row.i for row in rows)


def by_score_then_id(choice):
    return -choice[0], choice[1].approved_id


def is_after(first, second):
    return first is not None and second is not None and first > second


def pair_of(row):
    return row.source_string or None, row.matched_string or None


def make_name_preference_key(pairs):
    occurrences = Counter(name for pair in pairs for name in pair)
    return lambda name: (len(tokens(name)), -occurrences[name], len(name), name)


def suggestions(pairs):
    preference_key = make_name_preference_key(pairs)
    return {
        pair: min(
            (name for name in pair if tokens(name or "")),
            key=preference_key,
            default=None,
        )
        for pair in set(pairs) - {(None, None)}
    }


def repeats_among(records, threshold, time_window):
    spend_lines = [
        row
        for row in records
        if row.name is not None and row.loaded_at and text.parse_amount(row.spend)
    ]
    cached_score = cache(score)
    for amount, rows in group_by(
        sorted(spend_lines, key=lambda row: row.i),
        lambda row: text.parse_amount(row.spend),
    ).items():
        for index, row in enumerate(rows):
            candidates = [
                other
                for other in rows[:index]
                if abs(other.loaded_at - row.loaded_at) <= time_window
            ]
            if matches := [
                other
                for other in candidates
                if cached_score(row.name, other.name) >= threshold
            ]:
                first = matches[0]
                yield row.i, row.name, amount, first.i, first.name, cached_score(
                    row.name, first.name
                ), len(matches)


def cluster_with_vetoes(edges, vetoes):
    cluster_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = cluster_by_node[a] | cluster_by_node[b]
        if not any(merged.issuperset(veto) for veto in vetoes):
            cluster_by_node.update(dict.fromkeys(merged, merged))
    return set(cluster_by_node.values())
