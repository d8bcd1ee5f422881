"""Envelope documents round-trip into the loader's inputs; snapshots hold no password."""

import json

import handmade
from retail_marts.plans import ingest
from retail_marts.sources.audit import AuditLog
from retail_marts.sources.snapshots import read_envelopes


def test_envelope_document_round_trip(spark, store, tmp_path):
    users = [{k: v for k, v in u.items()} for u in handmade.USERS]
    doc = {"source": "shop_users_api", "extracted_at": handmade.LOAD_TIME.isoformat(),
           "total_users": len(users), "users": users}
    (tmp_path / "envelope.json").write_text(json.dumps(doc, indent=2), encoding="utf-8")
    feed, manifests = read_envelopes(spark, str(tmp_path / "envelope.json"), first_envelope_id=1)
    expected = handmade.user_feed(spark, handmade.USERS, envelope_id=1)
    assert sorted(map(repr, feed.collect())) == sorted(map(repr, expected.collect()))
    manifest = manifests.collect()
    assert len(manifest) == 1 and manifest[0]["total_users"] == 4

    ingest.ingest_users(store, feed, manifests, AuditLog(store))
    assert store.read(ingest.USERS).count() == 4
    written = store.spark.read.text(store.path(ingest.USER_SNAPSHOT)).collect()
    assert len(written) == 4 and all("password" not in r["value"] for r in written)
    assert store.read(ingest.USER_SNAPSHOT_MANIFEST).first()["total_users"] == 4


def test_envelopes_with_the_api_names_are_read_in_full(spark, tmp_path):
    # Made-up customers.
    for n in (1, 2):
        user = {"id": n, "firstName": f"Ann{n}", "lastName": "Ode", "maidenName": "Poe", "birthDate": "1990-5-3",
                "address": {"city": "Bonn", "stateCode": "NW", "postalCode": "53111"}}
        doc = {"source": "shop_users_api", "extracted_at": handmade.LOAD_TIME.isoformat(), "total_users": 1, "users": [user]}
        (tmp_path / f"{n}.json").write_text(json.dumps(doc), encoding="utf-8")
    feed, manifests = read_envelopes(spark, str(tmp_path), first_envelope_id=5)
    names = ("envelope_id", "id", "first_name", "last_name", "maiden_name", "birth_date", "address.state_code", "address.postal_code")
    assert sorted(map(tuple, feed.select(*names).collect())) == [
        (n + 4, n, f"Ann{n}", "Ode", "Poe", "1990-5-3", "NW", "53111") for n in (1, 2)]
    assert sorted(r.envelope_id for r in manifests.collect()) == [5, 6]
