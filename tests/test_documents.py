import datetime as dt

from strata.plans import campaigns, documents

D = dt.date


def test_pricing_and_deliveries(spark):
    cond = spark.createDataFrame([("1", "10", "PR00", 100.0), ("1", "10", "K004", -10.0), ("1", "10", "PI01", 70.0)],
                                 "vbeln string, posnr string, kschl string, kwert double")
    p = documents.pricing_summary(cond).first()
    assert (p.list_price, p.discount, p.adjusted_price, p.intercompany_price) == (100.0, -10.0, 90.0, 70.0)
    heads = spark.createDataFrame([("D1", "J", D(2024, 1, 5), D(2024, 1, 3), "C", 10.0, 2.0, 1.0),
                                   ("D2", "T", D(2024, 1, 5), D(2024, 1, 6), "B", 10.0, 2.0, 1.0)],
                                  "vbeln string, vbtyp string, wadat date, wadat_ist date, gbstk string, "
                                  "netwr double, brgew double, volum double")
    items = spark.createDataFrame([("D1", "1", "M", 1.0), ("D2", "1", "M", 1.0)],
                                  "vbeln string, posnr string, matnr string, lfimg double")
    got = {r.vbeln: (r.is_return, r.header_value, r.delay_days, r.status)
           for r in documents.deliveries(heads, items).collect()}
    assert got == {"D1": (False, 10.0, 2, "Completely processed"), "D2": (True, -10.0, -1, "Partially processed")}


def test_billing(spark):
    heads = spark.createDataFrame([("B1", D(2024, 1, 3)), ("B2", D(2024, 1, 4))], "vbeln string, fkdat date")
    items = spark.createDataFrame([("B1", "1", 5.0, 1.0), ("B2", "1", 5.0, 1.0)],
                                  "vbeln string, posnr string, netwr double, fkimg double")
    cond = spark.createDataFrame([("B1", "1", "BO01", -1.0)], "vbeln string, posnr string, kschl string, kwert double")
    b = {r.vbeln: (r.rebate, r.lines_in_month) for r in documents.billing(heads, items, cond).collect()}
    assert b == {"B1": (-1.0, 2), "B2": (0.0, 2)}


def test_invoices_and_master(spark):
    lines = spark.createDataFrame([
        ("I", "1", "LINE", None, 2.0, 10.0, 8.0, 16.0, D(2024, 1, 1), False),
        ("I", "2", "TAX", "1", None, None, None, 3.2, D(2024, 1, 2), False)],
        "invoice_id string, line_id string, line_type string, link_to_line_id string, quantity double, "
        "unit_list_price double, unit_selling_price double, amount double, gl_date date, is_intercompany boolean")
    heads = spark.createDataFrame([("I", "C1")], "invoice_id string, customer string")
    inv = documents.invoices(heads, lines).collect()
    assert len(inv) == 1 and inv[0].tax_amount == 3.2 and inv[0].discount_amount == 4.0
    assert inv[0].ledger_date == D(2024, 1, 2)
    items = spark.createDataFrame([("X",)], "item_id string")
    texts = spark.createDataFrame([("X", "EN", "b"), ("X", "DE", "a")], "item_id string, language string, description string")
    cats = spark.createDataFrame([("X", "INV", "c")], "item_id string, category_set string, category string")
    m = documents.item_master(items, texts, cats).first()
    assert [d.language for d in m.descriptions] == ["DE", "EN"]


def test_campaign_feeds(spark):
    targeting = ('{"flexible_spec": [{"interests": [{"id": "1", "name": "Running"}]}], '
                 '"custom_audiences": [{"id": "9", "name": "Buyers", "subtype": "LOOKALIKE"}]}')
    ads = spark.createDataFrame([("A1", targeting), ("A2", "not json")], "adset_id string, targeting string")
    got = {(r.adset_id, r.audience_type, r.audience_id) for r in campaigns.targeting_audiences(ads).collect()}
    assert got == {("A1", "interest", "1"), ("A1", "lookalike", "9")}
    resp = spark.createDataFrame([("b", '[{"campaign": "meta::7", "category": "Shoes"}, '
                                        '{"campaign": "meta::8", "category": "Hats"}]')], "batch string, response string")
    camps = spark.createDataFrame([(7,)], "campaign_id bigint")
    cats = spark.createDataFrame([("Shoes",), ("Hats",)], "category string")
    v = {r.campaign_id: r.status for r in campaigns.validate_matches(resp, camps, cats).collect()}
    assert v == {7: "OK", 8: "UNKNOWN_CAMPAIGN"}
    ad = spark.createDataFrame([(D(2024, 1, 2), 7, "US", 10, 1, 2_000_000)],
                               "date date, campaign_id bigint, country string, impressions bigint, clicks bigint, "
                               "cost_micros bigint")
    sales = spark.createDataFrame([(D(2024, 1, 3), "Shoes", "US", 50.0, False), (D(2024, 1, 3), "Shoes", "US", 9.0, True)],
                                  "date date, category string, country string, net_value double, cancelled boolean")
    mapping = spark.createDataFrame([(7, "Shoes")], "campaign_id bigint, category string")
    r = campaigns.ads_vs_sales(ad, sales, mapping).first()
    assert (r.ad_cost, r.sales_value, r.week_start) == (2.0, 50.0, D(2023, 12, 31))
