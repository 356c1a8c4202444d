"""Row-by-row reference implementations of the XML parsing and sheet replay jobs, using plain dictionaries.

Each function named after a query returns rows containing at least that query's columns.
"""

import json
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import pairwise
from xml.etree import ElementTree

import pyarrow.parquet as pq

RETAILER_KINDS = ("search", "lookup", "taxonomy")
ASIN = "Identifiers/MarketplaceASIN/ASIN"
ATTRIBUTES = "Title Model PartNumber ItemPartNumber Brand Manufacturer Label Publisher PackageQuantity NumberOfItems"
# Title quantity patterns in priority order. N matches a number; L matches a number with any surrounding text.
QUANTITY_PATTERNS = r"""
    set.of.N Lset pack.of.N box.of.N bag.of.N N.pc N.piece N.drops Lcount Lct Lcnt Lpack Lpk Lpck ,\sN Lbox Lbx
    N.bag N.ea N.sheet N.pair N.capsule \s\(N\)
""".split()


class Tables(dict):
    """Lazily load each Parquet table in a folder as ``{first column: row}``, deduplicating rows by that key."""

    def __init__(self, folder):
        super().__init__()
        self.folder = folder

    def __missing__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        self[name] = {next(iter(row.values())): row for row in rows}
        return self[name]


def _parse_xml(text):
    try:
        root = ElementTree.fromstring(text)
    except (ElementTree.ParseError, TypeError):
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def _find_text(element, path):
    return None if element is None else element.findtext(path) or None


def _json_text(value):
    return value if value is None or isinstance(value, str) else str(value).lower()


def _get_json_objects(document, name):
    return [
        entry if isinstance(entry, dict) else {} for entry in document.get(name) or []
    ]


def _parse_integer(text):
    return int(text) if text and re.fullmatch(r"\s*-?[0-9]+\s*", text) else None


def _parse_money(text):
    is_numeric = text and re.fullmatch(r"\s*-?[0-9]+(\.[0-9]+)?\s*", text)
    return Decimal(text).quantize(Decimal("0.01")) if is_numeric else None


def _parse_flag(text, true_value="true", false_value="false"):
    return {true_value: True, false_value: False}.get((text or "").lower())


def _parse_ranks(element, path="SalesRankings/SalesRank"):
    return [
        {
            "category_id": _find_text(rank, "ProductCategoryId"),
            "rank": _parse_integer(_find_text(rank, "Rank")),
        }
        for rank in element.findall(path)[:4]
    ]


def _parse_response(response):
    """Return the parsed body, error code and total result count."""
    document, error_code, total = _parse_any_format(response)
    if (
        error_code is None
        and response["format"] == "json"
        and not isinstance(document, dict)
    ):
        return None, "ET.fromstring_error", None
    return document, error_code, total


def _parse_any_format(response):
    body, kind = response["body"], response["kind"]
    if body is None:
        return None, "no_data_returned_from_api", None
    if response["format"] == "tsv":
        return body, None, None
    try:
        document = json.loads(
            body if response["format"] == "json" else "", parse_float=str
        )
        error_code = _json_text((document.get("errors") or [{}])[0].get("code"))
        total = _parse_integer(_json_text(document.get("totalResults")))
    except json.JSONDecodeError:
        document = _parse_xml(body)
        if document is None:
            return None, "ET.fromstring_error", None
        if kind in RETAILER_KINDS:
            error_code = next(
                (
                    element.text
                    for element in document.findall("error/code")
                    if element.text
                ),
                None,
            )
        else:
            error_code = (
                "failed"
                if document.find("Error") is not None or response["format"] == "json"
                else None
            )
        total = _parse_integer(_find_text(document, "totalResults"))
    if error_code is not None or kind != "search":
        return document, error_code, None
    return (
        document,
        {None: "totalResults_tag_not_found", 0: "totalResults_value_is_0"}.get(total),
        total,
    )


def _sorted_responses(tables, *kinds):
    responses = [
        response
        for response in tables["responses"].values()
        if response["kind"] in kinds
    ]
    return sorted(
        responses, key=lambda response: (response["fetched"], response["response_id"])
    )


def _iter_successful_responses(tables, *kinds):
    for response in _sorted_responses(tables, *kinds):
        document, error_code, _ = _parse_response(response)
        if error_code is None:
            yield response, document


def _iter_entries(tables, kind, path):
    for response, document in _iter_successful_responses(tables, kind):
        for position, entry in enumerate(document.findall(path), 1):
            yield {**response, "position": position}, entry


def _sheet_keys(tables, sheet):
    return [
        row["cells"][0]
        for row in tables["sheet_rows"].values()
        if row["sheet"] == sheet and any(row["cells"][:1])
    ]


def _select_fields(row, names):
    return {name: row.get(name) for name in names.split()}


def classify_responses(tables):
    return [
        dict(
            zip(("error_code", "total_results"), _parse_response(response)[1:]),
            **response,
        )
        for response in _sorted_responses(tables, *RETAILER_KINDS)
    ]


def archive_responses(tables):
    groups = defaultdict(list)
    for response in tables["responses"].values():
        error_code = _parse_response(response)[1]
        outcome = (
            "ok"
            if error_code is None
            else error_code if response["kind"] in RETAILER_KINDS else "failed"
        )
        groups[response["kind"], outcome].append(response)
    for (kind, outcome), responses in groups.items():
        fetch_times = [response["fetched"] for response in responses]
        yield {
            "kind": kind,
            "outcome": outcome,
            "num_responses": len(responses),
            "body_bytes": sum(
                len((response["body"] or "").encode()) for response in responses
            ),
            "first_fetched": min(fetch_times),
            "last_fetched": max(fetch_times),
        }


def _iter_items(tables, *kinds):
    for response, document in _iter_successful_responses(tables, *kinds):
        if isinstance(document, dict):
            items = [
                {name: _json_text(value) for name, value in item.items()}
                for item in _get_json_objects(document, "items")
            ]
        else:
            items = [
                {child.tag: child.text for child in item}
                for item in document.findall("items/item")
            ]
        for position, item in enumerate(items, 1):
            yield _select_fields(response, "response_id fetched category_id") | {
                "position": position,
                "wm_id": _parse_integer(item.get("itemId")),
                "name": item.get("name"),
                "price": _parse_money(item.get("salePrice")),
                "upc": item.get("upc"),
                "model": item.get("modelNumber"),
                "brand": item.get("brandName"),
                "in_stock": item.get("stock"),
                "avail_online": _parse_flag(item.get("availableOnline")),
                "free_ship": _json_text(
                    _parse_flag(item.get("freeShippingOver35Dollars"))
                ),
                "clearance": _parse_flag(item.get("clearance")),
            }


def _upsert_item(tables, item):
    stored_item = tables["retail_items"].setdefault(item["wm_id"], {})
    stored_item |= _select_fields(
        item,
        "wm_id fetched name price upc model brand in_stock avail_online free_ship clearance",
    )
    return stored_item


def search_item_rows(tables):
    for item in _iter_items(tables, "search"):
        upc = item["upc"] or ""
        reject_conditions = {
            "no_item_id": item["wm_id"] is None,
            "upc_missing": not upc,
            "upc_not_numeric": not (upc.isascii() and upc.isdigit()),
            "upc_too_long": len(upc) > 12,
        }
        reason = next(
            (name for name, applies in reject_conditions.items() if applies), None
        )
        yield item | {"reject_reason": reason, "upc": None if reason else upc.zfill(12)}


def catalog_crawl_load(tables, watermarks=None):
    for item in search_item_rows(tables):
        watermark = (watermarks or {}).get(item["wm_id"]) or item["fetched"]
        if item["reject_reason"] is None and item["fetched"] >= watermark:
            stored_item = _upsert_item(tables, item)
            if item["category_id"] is not None:
                stored_item["path"] = item["category_id"]
    items = tables["retail_items"].values()
    upc_counts = Counter(item["upc"] for item in items)
    return [
        item | {"dup": item["upc"] is not None and upc_counts[item["upc"]] > 1}
        for item in items
    ]


def stream_catalog(tables):
    return catalog_crawl_load(
        tables,
        {wm_id: item["fetched"] for wm_id, item in tables["retail_items"].items()},
    )


def source_price_changes(tables):
    history = defaultdict(dict)
    for item in _iter_items(tables, "search", "lookup"):
        if item["wm_id"] is not None and item["price"] is not None:
            history[item["wm_id"]][item["fetched"]] = item["price"]
    return [
        dict(
            wm_id=wm_id,
            fetched=ts,
            previous_fetched=prev_ts,
            old_price=old,
            new_price=new,
            price_change=new - old,
        )
        for wm_id, prices in history.items()
        for (prev_ts, old), (ts, new) in pairwise(prices.items())
        if new != old
    ]


def _iter_leaf_categories(response, tree):
    for dept in tree.findall("category"):
        for cat in dept.findall("children/category"):
            for subcat in cat.findall("children/category"):
                leaf = _select_fields(response, "response_id fetched") | {
                    "full_id": _find_text(subcat, "id")
                }
                for depth, (level, node) in enumerate(
                    {"dept": dept, "cat": cat, "subcat": subcat}.items()
                ):
                    tokens = (_find_text(node, "id") or "").split("_") + [""] * 2
                    leaf |= {
                        f"{level}_id": _parse_integer(tokens[depth]),
                        f"{level}_name": _find_text(node, "name"),
                    }
                if None not in (leaf["dept_id"], leaf["cat_id"], leaf["subcat_id"]):
                    yield leaf


def taxonomy_leaves(tables):
    return [
        leaf
        for response, tree in _iter_successful_responses(tables, "taxonomy")
        for leaf in _iter_leaf_categories(response, tree)
    ]


def mirror_taxonomy(tables):
    taxonomy = tables["taxonomy"]
    mirror = {full_id: dict(row) for full_id, row in taxonomy.items()}
    for response, tree in _iter_successful_responses(tables, "taxonomy"):
        for leaf in _iter_leaf_categories(response, tree):
            row = taxonomy.setdefault(
                leaf["full_id"], leaf | {"birthdate": response["fetched"].date()}
            )
            row |= _select_fields(leaf, "dept_name cat_name subcat_name") | {
                "update_uuid": response["response_id"]
            }
        for full_id, row in taxonomy.items():
            if row["update_uuid"] is not None:
                row["active"] = row["update_uuid"] == response["response_id"]
            mirror.setdefault(full_id, dict(row))["active"] = row["active"]
    return mirror.values()


def taxonomy_sync(tables):
    return [
        tables["taxonomy"][row["full_id"]] | {"first_name": row["subcat_name"]}
        for row in mirror_taxonomy(tables)
    ]


def crawl_outcomes(tables):
    crawls = defaultdict(list)
    for response in classify_responses(tables):
        if response["kind"] == "search" and response["crawl_id"] is not None:
            crawls[response["crawl_id"]].append(response)
    for attempts in crawls.values():
        error_codes = [
            attempt["error_code"]
            for attempt in attempts
            if attempt["error_code"] is not None
        ]
        total = attempts[0]["total_results"]
        if error_codes:
            total = 0 if error_codes[-1] in ("4003", "totalResults_value_is_0") else -1
        yield _select_fields(attempts[0], "crawl_id category_id query") | {
            "finished": attempts[-1]["fetched"],
            "successes": len(attempts) - len(error_codes),
            "failures": len(error_codes),
            "billable_calls": len(attempts)
            - error_codes.count("no_data_returned_from_api"),
            "status": (
                ",".join(dict.fromkeys(error_codes)) if error_codes else "success"
            ),
            "total": total,
            "totals": [
                attempt["total_results"]
                for attempt in attempts
                if attempt["total_results"] is not None
            ],
        }


def keyword_page_plan(tables):
    crawls = sorted(
        crawl_outcomes(tables), key=lambda crawl: (crawl["finished"], crawl["crawl_id"])
    )
    latest = {
        crawl["query"]: crawl
        for crawl in crawls
        if crawl["category_id"] is None and crawl["query"] is not None
    }
    for crawl in latest.values():
        total = next(iter(crawl["totals"]), None)
        for page_number, start in enumerate(
            range(1, min(max(total or 0, 1), 1000) + 1, 25), 1
        ):
            yield crawl | dict(
                total_results=total,
                start_index=start,
                landed=page_number <= crawl["successes"],
            )


def record_crawl_status(tables):
    for crawl in sorted(
        crawl_outcomes(tables), key=lambda crawl: (crawl["finished"], crawl["crawl_id"])
    ):
        category = tables["taxonomy"].get(crawl["category_id"], {})
        category["success"] = crawl["status"]
        if crawl["total"] != -1:
            category.update(last_searched=crawl["finished"], num_items=crawl["total"])
    return tables["taxonomy"].values()


def match_product_rows(tables):
    for response, result in _iter_entries(
        tables, "match", "GetMatchingProductForIdResult"
    ):
        products = [
            entry
            for entry in enumerate(result.findall("Products/Product"), 1)
            if _find_text(entry[1], ASIN)
        ]
        for position, product in products:
            yield response | {
                "result_pos": response["position"],
                "product_pos": position,
                "requested_id": result.get("Id") or None,
                "asin": _find_text(product, ASIN),
                "title": _find_text(product, "AttributeSets/ItemAttributes/Title"),
                "brand": _find_text(product, "AttributeSets/ItemAttributes/Brand"),
                "var_parent": _find_text(
                    product, f"Relationships/VariationParent/{ASIN}"
                ),
                "ranks": _parse_ranks(product),
                "route": (
                    "accepted"
                    if response["id_type"] == "asin" or len(products) == 1
                    else "ambiguous"
                ),
            }


def attach_source(tables):
    for product in match_product_rows(tables):
        requested = zip(product["requested_keys"] or [], product["wm_ids"] or [])
        wm_id = next(
            (
                wm_id
                for key, wm_id in requested
                if key is not None and key == product["requested_id"]
            ),
            None,
        )
        yield product | _source(tables, wm_id)


def _source(tables, wm_id):
    item = tables["retail_items"].get(wm_id, {})
    return {
        **_select_fields(item, "wm_id upc"),
        **{
            f"wm_{name}": item.get(name) for name in ("name", "price", "model", "brand")
        },
        "wm_instock": (item["in_stock"] or "").lower() == "available" if item else None,
        "free_ship": _parse_flag(item.get("free_ship")),
    }


def _upsert_match(tables, match):
    new_listing = _select_fields(match, "asin wm_id wm_name upc") | {
        "az_name": match["title"],
        "az_brand": match["brand"],
    }
    tables["listings"].setdefault(match["asin"], new_listing).update(
        _select_fields(match, "wm_price wm_instock free_ship var_parent ranks")
    )


def match_listings(tables):
    for match in attach_source(tables):
        if match["route"] == "accepted":
            _upsert_match(tables, match)
    return tables["listings"].values()


def hold_ambiguous_matches(tables):
    candidates = {row["unique_id"]: row for row in candidate_attributes(tables)}
    for match in attach_source(tables):
        if match["route"] == "ambiguous" and match["wm_id"] is not None:
            key = f"{match['wm_id']}{match['asin']}"
            row = candidates.setdefault(
                key, _select_fields(match, "wm_id asin") | {"unique_id": key}
            )
            row |= _select_fields(match, "upc wm_name wm_price wm_model wm_brand title")
    return candidates.values()


def candidate_attributes(tables):
    for candidate in tables["candidates"].values():
        attributes, relationships, ranks = (
            _parse_xml(candidate[name])
            for name in ("item_attribs", "relationships", "sales_ranks")
        )
        row = {
            re.sub("(?<=.)(?=[A-Z])", "_", tag).lower(): _find_text(attributes, tag)
            for tag in ATTRIBUTES.split()
        }
        if relationships is not None:
            row["var_parent"] = _find_text(relationships, f"VariationParent/{ASIN}")
            row["var_children"] = ",".join(
                child.text
                for child in relationships.findall(f"VariationChild/{ASIN}")
                if child.text
            )
        yield candidate | row | {
            "ranks": None if ranks is None else _parse_ranks(ranks, "SalesRank")
        }


def promote_confirmed_matches(tables):
    confirmed = [row for row in candidate_attributes(tables) if row["verdict"]]
    inserted_asins = set()
    for row in sorted(confirmed, key=lambda row: (row["wm_id"] or 0, row["unique_id"])):
        if row["wm_id"] not in tables["retail_items"]:
            outcome = "no_item"
        elif listing := tables["listings"].get(row["asin"]):
            outcome = (
                "already_listed" if listing["wm_id"] == row["wm_id"] else "conflict"
            )
        else:
            outcome = "conflict" if row["asin"] in inserted_asins else "inserted"
            inserted_asins.add(row["asin"])
        promotion_fields = dict(
            wm_id=row["wm_id"],
            outcome=outcome,
            az_name=row["title"],
            az_brand=row["brand"],
        )
        yield row | _source(tables, row["wm_id"]) | promotion_fields


def variation_families(tables):
    groups = [
        [asin, *filter(None, [listing["var_parent"]])]
        for asin, listing in tables["listings"].items()
    ]
    for candidate in tables["candidates"].values():
        root = _parse_xml(candidate["relationships"])
        variations = (
            []
            if root is None
            else [*root.findall("VariationParent"), *root.findall("VariationChild")]
        )
        groups.append(
            [
                candidate["asin"],
                *filter(
                    None, (_find_text(variation, ASIN) for variation in variations)
                ),
            ]
        )
    families = {}
    for group in groups:
        family = set(group).union(*(families.get(asin, ()) for asin in group))
        families |= dict.fromkeys(family, family)
    return [
        dict(asin=asin, family_id=min(family), family_size=len(family))
        for asin, family in families.items()
    ]


def parse_title_quantity(title):
    best_match = None
    for pattern in QUANTITY_PATTERNS:
        regex = (
            pattern.replace("N", "([0-9]+)")
            .replace("L", "(?s:.*?)([0-9]+).*?")
            .replace(r"\s", r"(?a:\s)")
        )
        matches = list(re.finditer(regex, title or "", re.IGNORECASE))
        if matches and (best_match is None or matches[-1].start() > best_match.start()):
            best_match = matches[-1]
    return int(best_match[1]) if best_match and int(best_match[1]) < 2**63 else None


def pack_sizes(tables):
    for row in candidate_attributes(tables):
        for prefix, title in {"wm": row["wm_name"], "az": row["title"]}.items():
            row |= {
                f"{prefix}_pack": parse_title_quantity(title),
                f"{prefix}_missing": title is None,
            }
        yield row


def pack_size_agreement(tables):
    asins_by_item = defaultdict(list)
    for row in pack_sizes(tables):
        sizes = {
            1 if row[name] is None else row[name] for name in ("wm_pack", "az_pack")
        }
        asins_by_item[row["wm_id"]].append(
            None
            if row["wm_missing"] or row["az_missing"] or len(sizes) > 1
            else row["asin"]
        )
    asins_by_item.pop(None, None)
    for wm_id, asins in asins_by_item.items():
        matching_asins = [asin for asin in asins if asin is not None]
        sole_asin = matching_asins[0] if len(matching_asins) == 1 else None
        yield dict(
            wm_id=wm_id,
            num_candidates=len(asins),
            num_agreeing=len(matching_asins),
            sole_asin=sole_asin,
        )


def competitive_prices(tables):
    for response, result in _iter_entries(
        tables, "buy_box", "GetCompetitivePricingForASINResult"
    ):
        row = {
            "asin": result.get("ASIN") or None,
            "ranks": _parse_ranks(result, "Product/SalesRankings/SalesRank"),
        }
        for price in result.findall(
            "Product/CompetitivePricing/CompetitivePrices/CompetitivePrice[@condition='New']"
        ):
            landed_price = _parse_money(_find_text(price, "Price/LandedPrice/Amount"))
            row["comp_price"] = (
                _parse_money(_find_text(price, "Price/ListingPrice/Amount"))
                if landed_price is None
                else landed_price
            )
        for value in result.findall("Product/CompetitivePricing/TradeInValue"):
            row["trade_in"] = _parse_money(_find_text(value, "Amount"))
        yield response | row


def _parse_offers(result):
    return [
        (
            _find_text(offer, "Qualifiers/FulfillmentChannel"),
            _parse_money(_find_text(offer, "Price/LandedPrice/Amount")),
        )
        for offer in result.findall("Product/LowestOfferListings/LowestOfferListing")
    ]


def offer_rows(tables):
    for response, result in _iter_entries(
        tables, "offers", "GetLowestOfferListingsForASINResult"
    ):
        for position, (channel, price) in list(enumerate(_parse_offers(result), 1)) or [
            (None, (None, None))
        ]:
            yield response | dict(
                asin=result.get("ASIN") or None,
                offer_pos=position,
                channel=channel,
                landed_price=price,
            )


def lowest_offers(tables):
    for response, result in _iter_entries(
        tables, "offers", "GetLowestOfferListingsForASINResult"
    ):
        row = {"asin": result.get("ASIN") or None}
        for name, target_channel in {
            "lowest_fba": "Amazon",
            "lowest_merch": "Merchant",
        }.items():
            prices = [
                price
                for channel, price in _parse_offers(result)
                if channel == target_channel and price is not None
            ]
            row[name] = min(prices, default=None)
        yield response | row


def _iter_fee_quotes(tables):
    for response, document in _iter_successful_responses(tables, "fees"):
        for result in _get_json_objects(document, "results"):
            fee = (
                "-1"
                if (result.get("error") or {}).get("code")
                else _json_text(result.get("total_fees_estimate"))
            )
            price = _json_text(result.get("listing_price"))
            yield response | {
                "asin": result.get("id_value"),
                "my_price": _parse_money(price),
                "fees_est": _parse_money(fee),
            }


def _refresh_quotes(tables, kind, asins=None):
    reader, columns, stage = {
        "buy_box": (competitive_prices, "comp_price trade_in ranks", "az_comp_price"),
        "offers": (lowest_offers, "lowest_fba lowest_merch", "az_lowest_offer"),
        "fees": (_iter_fee_quotes, "my_price fees_est", "az_fees"),
    }[kind]
    for result in reader(tables):
        if asins is None or result["asin"] in asins:
            tables["listings"].get(result["asin"], {}).update(
                _select_fields(result, columns)
            )
    refresh_times = {asin: row[stage] for asin, row in tables["listing_stamps"].items()}
    for response, _ in _iter_successful_responses(tables, kind):
        refresh_times |= dict.fromkeys(
            response["requested_keys"] or [], response["fetched"]
        )
    return [
        listing | {stage: refresh_times.get(asin)}
        for asin, listing in tables["listings"].items()
    ]


def _refresh_all_quotes(tables, asins=None):
    for kind in ("buy_box", "offers", "fees"):
        _refresh_quotes(tables, kind, asins)


def buy_box_refresh(tables):
    return _refresh_quotes(tables, "buy_box")


def lowest_offer_refresh(tables):
    return _refresh_quotes(tables, "offers")


def inventory_supply(tables):
    for response, member in _iter_entries(
        tables, "supply", "ListInventorySupplyResult/InventorySupplyList/member"
    ):
        available = _parse_integer(_find_text(member, "InStockSupplyQuantity")) or 0
        total = _parse_integer(_find_text(member, "TotalSupplyQuantity"))
        if sku := _find_text(member, "SellerSKU"):
            processing = 0 if total is None else total - available
            yield response | dict(
                sku=sku,
                fnsku=_find_text(member, "FNSKU"),
                processing=processing,
                available=available,
            )


def supply_refresh(tables):
    for member in inventory_supply(tables):
        tables["skus"].get(member["sku"], {}).update(
            _select_fields(member, "fnsku processing available")
        )
    return tables["skus"].values()


def reconcile_reports(tables):
    requests, reports = (
        {
            _find_text(entry, "ReportRequestId"): entry
            for _, entry in _iter_entries(tables, kind, path)
        }
        for kind, path in (
            ("report_requests", "GetReportRequestListResult/ReportRequestInfo"),
            ("report_list", "GetReportListResult/ReportInfo"),
        )
    )
    for request_id in {*requests, *reports} - {None}:
        request = requests.get(request_id)
        report = reports.get(request_id)
        status = _find_text(request, "ReportProcessingStatus")
        yield {
            "request_id": request_id,
            "report_type": _find_text(report, "ReportType")
            or _find_text(request, "ReportType"),
            "status": status,
            "report_id": _find_text(request, "GeneratedReportId")
            or _find_text(report, "ReportId"),
            "ready": status == "_DONE_",
        }


def _net_profit(listing):
    price, cost, fee = _select_fields(listing, "my_price wm_price fees_est").values()
    return None if None in (price, cost, fee) or fee == -1 else price - cost - fee


def _target_price(listing):
    buy_box_price, fba_price, merchant_price = _select_fields(
        listing, "comp_price lowest_fba lowest_merch"
    ).values()
    prices = [
        price
        for price in (buy_box_price, fba_price, (merchant_price or 0) * Decimal("1.15"))
        if price
    ]
    price = (
        fba_price
        if buy_box_price and fba_price and not merchant_price
        else min(prices, default=None)
    )
    return price and price.quantize(Decimal("0.01"), ROUND_HALF_EVEN)


def _evaluate_listings(tables):
    for listing in tables["listings"].values():
        listing.update(net=_net_profit(listing), dept=None, salesrank=None)
        for rank in reversed((listing["ranks"] or [])[:4]):
            if department := rank and tables["departments"].get(rank["category_id"]):
                has_rank_data = rank["rank"] is not None and department["num_products"]
                listing["dept"] = department["dept_name"]
                listing["salesrank"] = (
                    rank["rank"] / department["num_products"] if has_rank_data else None
                )
    return tables["listings"].values()


def _transfer_source_fields(tables, item_ids=None):
    for listing in tables["listings"].values():
        item = tables["retail_items"].get(listing["wm_id"])
        if item and (item_ids is None or item["wm_id"] in item_ids):
            in_stock = _parse_flag(item["in_stock"], "available", "not available")
            listing.update(
                wm_price=item["price"],
                free_ship=_parse_flag(item["free_ship"]),
                wm_instock=in_stock,
            )


def _shortlist(tables, listings):
    restricted_brands = {
        brand.strip(" ").lower() for brand in _sheet_keys(tables, "brands")
    }
    return {
        listing["asin"]: listing
        for listing in listings
        if listing["wm_instock"] and listing["free_ship"] and (listing["net"] or 0) > 0
        if listing["salesrank"] is not None and listing["salesrank"] <= 0.1
        if listing["az_brand"] is None
        or listing["az_brand"].strip(" ").lower() not in restricted_brands
    }


def _apply_item_lookups(tables, item_ids):
    for item in _iter_items(tables, "lookup"):
        if item["wm_id"] is not None and item["wm_id"] in item_ids:
            _upsert_item(tables, item)


def best_buys_by_department(tables):
    _refresh_quotes(tables, "offers")
    _transfer_source_fields(tables)
    for listing in tables["listings"].values():
        if (price := _target_price(listing)) is not None:
            listing["my_price"] = price
    rank_by_dept = Counter()
    for listing in sorted(
        _shortlist(tables, _evaluate_listings(tables)).values(),
        key=lambda row: (-row["net"], row["asin"]),
    ):
        rank_by_dept[listing["dept"]] += 1
        if rank_by_dept[listing["dept"]] <= 10:
            yield listing | {"position": rank_by_dept[listing["dept"]]}


def keyed_change_feed(tables):
    attributes = "name price upc model brand in_stock avail_online free_ship clearance"
    writes = defaultdict(list)
    for item in search_item_rows(tables):
        if item["reject_reason"] is None:
            path = {} if item["category_id"] is None else {"path": item["category_id"]}
            writes[item["response_id"]].append(
                ("retail_items", item["wm_id"], _select_fields(item, attributes) | path)
            )
    for item in _iter_items(tables, "lookup"):
        writes[item["response_id"]].append(
            ("retail_items", item["wm_id"], _select_fields(item, attributes))
        )
    columns_by_reader = {
        competitive_prices: "comp_price trade_in ranks",
        lowest_offers: "lowest_fba lowest_merch",
        _iter_fee_quotes: "my_price fees_est",
    }
    for reader, columns in columns_by_reader.items():
        for result in reader(tables):
            if result["asin"] in tables["listings"]:
                writes[result["response_id"]].append(
                    ("listings", result["asin"], _select_fields(result, columns))
                )

    versions = Counter()
    for response in _sorted_responses(
        tables, "search", "lookup", "buy_box", "offers", "fees"
    ):
        latest = {
            (table, key): values
            for table, key, values in writes[response["response_id"]]
            if key is not None
        }
        for (table, key), values in latest.items():
            action, row = "update" if key in tables[table] else "insert", tables[
                table
            ].setdefault(key, {})
            changed_columns = sorted(
                name for name, value in values.items() if row.get(name) != value
            )
            row |= values
            if changed_columns or action == "insert":
                versions[table, key] += 1
                change_event = dict(
                    table_name=table,
                    row_key=str(key),
                    action=action,
                    changed=changed_columns,
                )
                yield response | change_event | {"version": versions[table, key]}


def hourly_discovery(tables):
    """Load responses in hourly batches. Each batch starts from the table state produced by earlier batches."""
    by_hour = defaultdict(dict)
    watermarks = {
        wm_id: item["fetched"] for wm_id, item in tables["retail_items"].items()
    }
    for response_id, response in tables["responses"].items():
        by_hour[response["fetched"].replace(minute=0, second=0, microsecond=0)][
            response_id
        ] = response
    for _, tables["responses"] in sorted(by_hour.items()):
        items = catalog_crawl_load(tables, watermarks)
        match_listings(tables)
        _refresh_all_quotes(tables)
        # Both matches and buy-box quotes include sales ranks, so keep the most recently fetched.
        rank_updates = [
            row for row in match_product_rows(tables) if row["route"] == "accepted"
        ]
        rank_updates += competitive_prices(tables)
        for row in sorted(
            rank_updates, key=lambda row: (row["fetched"], row["response_id"])
        ):
            tables["listings"].get(row["asin"], {})["ranks"] = row["ranks"]
    return items, _evaluate_listings(tables)


def stream_listing_profit(tables):
    _refresh_all_quotes(tables)
    return _evaluate_listings(tables)


def discovery_cycle(tables):
    catalog_crawl_load(tables)
    match_listings(tables)
    return stream_listing_profit(tables)


def refresh_shortlist(tables):
    _transfer_source_fields(tables)
    initial_shortlist = _shortlist(tables, _evaluate_listings(tables))
    _refresh_all_quotes(tables, initial_shortlist)
    refreshed = [
        listing | {"net_before": listing["net"], "net": _net_profit(listing)}
        for listing in initial_shortlist.values()
    ]
    final_shortlist = _shortlist(tables, refreshed)
    return [
        listing | {"kept": listing["asin"] in final_shortlist} for listing in refreshed
    ]


def add_items(tables):
    id_matches = (
        re.fullmatch(r"(-?[0-9]+)(\.0)?", cell)
        for cell in _sheet_keys(tables, "add_items")
    )
    item_ids = {int(id_match[1]) for id_match in id_matches if id_match}
    _apply_item_lookups(tables, item_ids)
    matches = [
        match
        for match in attach_source(tables)
        if match["route"] == "accepted" and match["wm_id"] in item_ids
    ]
    for match in matches:
        _upsert_match(tables, match)
    asins = {match["asin"] for match in matches}
    _refresh_all_quotes(tables, asins)
    return [
        listing for listing in _evaluate_listings(tables) if listing["asin"] in asins
    ]


def _register_sku(tables, purchase):
    if purchase["sku"] is not None and not purchase.get("omit_from_skus"):
        tables["skus"].setdefault(
            purchase["sku"], _select_fields(purchase, "sku asin wm_id")
        )


def _update_skus(tables):
    skus = tables["skus"]
    units_by_sku = defaultdict(Counter)
    for _, purchase in sorted(tables["purchases"].items()):
        _register_sku(tables, purchase)
        counts = _select_fields(
            purchase, "bought received cancelled packed returned lost diff_channel"
        )
        units_by_sku[purchase["sku"]].update(
            {name: count or 0 for name, count in counts.items()}
        )
    for sku in skus.keys() & units_by_sku.keys():
        qty = units_by_sku[sku]
        skus[sku]["enroute"] = max(
            qty["bought"] - qty["received"] - qty["cancelled"], 0
        )
        skus[sku]["stock"] = max(
            qty["received"]
            - qty["packed"]
            - qty["returned"]
            - qty["lost"]
            - qty["diff_channel"],
            0,
        )


def refresh_inventory(tables):
    _update_skus(tables)
    active_skus = [sku for sku in supply_refresh(tables) if not sku.get("discontinue")]
    item_ids = {sku["wm_id"] for sku in active_skus}
    _apply_item_lookups(tables, item_ids)
    _transfer_source_fields(tables, item_ids)
    _refresh_all_quotes(tables, {sku["asin"] for sku in active_skus})
    _evaluate_listings(tables)
    return [tables["listings"].get(sku["asin"], {}) | sku for sku in active_skus]


def sku_sales_metrics(tables):
    _update_skus(tables)
    supply_history = defaultdict(dict)
    for response, member in _iter_entries(
        tables, "supply", "ListInventorySupplyResult/InventorySupplyList/member"
    ):
        if (
            units := _parse_integer(_find_text(member, "TotalSupplyQuantity"))
        ) is not None:
            supply_history[_find_text(member, "SellerSKU")][response["fetched"]] = units
    results = (
        result
        for _, result in _iter_entries(
            tables, "offers", "GetLowestOfferListingsForASINResult"
        )
    )
    offer_counts = {
        result.get("ASIN"): len(_parse_offers(result))
        for result in results
        if result.get("ASIN")
    }
    for name, sku in tables["skus"].items():
        if len(snapshots := supply_history[name]) > 1:
            sku["units_sold"] = sum(
                max(before - after, 0) for before, after in pairwise(snapshots.values())
            )
            sku["monthly_sales"] = (
                30
                * sku["units_sold"]
                / ((max(snapshots) - min(snapshots)).total_seconds() / 86400)
            )
            total_units = (
                snapshots[max(snapshots)] + sku.get("enroute", 0) + sku.get("stock", 0)
            )
            sku["days_left"] = (
                30 * total_units / sku["monthly_sales"]
                if sku["monthly_sales"]
                else None
            )
        listing = tables["listings"].get(sku["asin"], {})
        yield sku | dict(
            unit_profit=_net_profit(listing), competition=offer_counts.get(sku["asin"])
        )


def profitable_spells(tables):
    changes = defaultdict(lambda: defaultdict(dict))
    for item in _iter_items(tables, "search", "lookup"):
        if item["wm_id"] is not None and item["price"] is not None:
            changes["item", item["wm_id"]][item["fetched"]]["wm_price"] = item["price"]
    columns_by_reader = {
        competitive_prices: "comp_price",
        lowest_offers: "lowest_fba lowest_merch",
        _iter_fee_quotes: "fees_est",
    }
    for reader, columns in columns_by_reader.items():
        for result in reader(tables):
            changes["listing", result["asin"]][result["fetched"]] |= _select_fields(
                result, columns
            )
    periods = []
    for asin, listing in tables["listings"].items():
        costs = changes["item", listing["wm_id"]]
        quotes = changes["listing", asin]
        period = None
        for event_time in sorted({*costs, *quotes}):
            listing |= costs.get(event_time, {}) | quotes.get(event_time, {})
            if (
                net := _net_profit(listing | {"my_price": _target_price(listing)}) or 0
            ) > 0:
                if period is None:
                    periods.append(
                        period := dict(asin=asin, started=event_time, nets=[])
                    )
                period["nets"].append(net)
            elif period:
                period["ended"], period = event_time, None
    return [
        row
        | dict(
            moments=len(row["nets"]), min_net=min(row["nets"]), max_net=max(row["nets"])
        )
        for row in periods
    ]


def _parse_date(text):
    """Parse a YYYY-MM-DD or M/D/YYYY date, raising ``ValueError`` if the format or date is invalid."""
    if not re.fullmatch(
        "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text
    ):
        raise ValueError(text)
    return datetime.strptime(text, "%m/%d/%Y" if "/" in text else "%Y-%m-%d").date()


def _parse_lot(piece):
    if not (match := re.fullmatch(" *([^ :]+) *(?:: *([0-9]+) *)?", piece)):
        raise ValueError(piece)
    return dict(
        date=_parse_date(re.sub(r"/([0-9]{2})\Z", r"/20\1", match[1])),
        qty=match[2] and int(match[2]),
    )


def _parse_cells(cells, layout):
    """Parse cells into a dict, or return None if any is invalid. Layout suffixes: # integer, ? boolean, @ date."""
    parsers = {
        "#": lambda cell: int(re.fullmatch(r"(-?[0-9]+)(\.0)?", cell)[1]),
        "?": lambda cell: {"true": True, "false": False}[cell.lower()],
        "@": _parse_date,
    }
    names = layout.split()
    try:
        return {
            name.rstrip("#?@"): parsers.get(name[-1], str)(cell) if cell else None
            for name, cell in zip(names, cells + [None] * len(names))
        }
    except (KeyError, TypeError, ValueError):
        return None


def _accepted_ledger_rows(tables):
    layouts = {
        "purchased": "purchase_id sku asin wm_id# bought# notes",
        "receipts": "purchase_id received# cancelled# lost# notes",
        "packing": "purchase_id labeled# packing# lost# pack_date@ notes sku non_joliet?",
        "expiry": "purchase_id lots",
        "flags": "sku fragile? polybag? expire? ingredients? discontinue? edit? non_joliet?",
    }
    uploads, seen_ids, accepted = defaultdict(dict), set(), {}
    for row_id, row in tables["sheet_rows"].items():
        if row["sheet"] in layouts:
            uploads[row["upload_id"], row["sheet"]][row_id] = _parse_cells(
                row["cells"], layouts[row["sheet"]]
            )
    for (_, sheet), rows in sorted(uploads.items()):
        is_valid = None not in rows.values()
        if is_valid and sheet == "purchased":
            new_ids = (
                {row["purchase_id"] for row in rows.values()}
                - {None}
                - tables["purchases"].keys()
            )
            is_valid = len(new_ids) == len(rows) and seen_ids.isdisjoint(new_ids)
            seen_ids |= new_ids if len(new_ids) == len(rows) else set()
        accepted |= {row_id: (sheet, row) for row_id, row in rows.items() if is_valid}
    return [accepted[row_id] for row_id in sorted(accepted)]


def ledger_cycle(tables):
    _update_skus(tables)
    for sheet, row in _accepted_ledger_rows(tables):
        purchase, sku = tables["purchases"].get(row.get("purchase_id"), {}), tables[
            "skus"
        ].get(row.get("sku"), {})
        match sheet:
            case "purchased":
                _register_sku(
                    tables, tables["purchases"].setdefault(row["purchase_id"], row)
                )
            case "receipts":
                purchase |= row
            case "packing":
                purchase |= _select_fields(row, "labeled lost pack_date notes")
                purchase["packed"] = (purchase.get("packed") or 0) + (
                    row["packing"] or 0
                )
                sku["non_joliet"] = row["non_joliet"]
            case "expiry":
                with suppress(ValueError):
                    text = (row["lots"] or "").strip(" ")
                    purchase["expire"] = [
                        _parse_lot(lot_text)
                        for lot_text in re.split("[,;]", text)
                        if text
                    ]
            case "flags":
                sku |= row
    _update_skus(tables)
    for purchase in tables["purchases"].values():
        sku = tables["skus"].get(purchase["sku"], {})
        balances = {f"sku_{name}": sku.get(name) for name in ("enroute", "stock")}
        yield purchase | _select_fields(sku, "discontinue non_joliet") | balances
