"""Declared schemas of the raw extracts.

Raw tables are read with these schemas rather than with whatever a file says,
so a drifted extract fails at the scan instead of deep inside a report.  ERP ids
and periods stay zero-padded strings; amounts are exact decimals.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

EVENT_PARAMS = ("ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, "
                "int_value: BIGINT, double_value: DOUBLE>>>")

DDL = {
    "order_item_log": (
        "mandt STRING, vbeln STRING, posnr STRING, matnr STRING, werks STRING, "
        "kwmeng DECIMAL(15,3), netwr DECIMAL(15,2), waerk STRING, erdat DATE, abgru STRING, "
        "arktx STRING, recordstamp TIMESTAMP, operation_flag STRING, is_deleted BOOLEAN"),
    "journal_lines": (
        "mandt STRING, bukrs STRING, gjahr STRING, belnr STRING, buzei STRING, blart STRING, "
        "rldnr STRING, koart STRING, shkzg STRING, hkont STRING, kunnr STRING, lifnr STRING, "
        "kostl STRING, prctr STRING, waers STRING, hwaer STRING, wrbtr DECIMAL(15,2), "
        "dmbtr DECIMAL(15,2), budat DATE, bldat DATE, zfbdt DATE, zbd1t DECIMAL(3,0), "
        "zbd2t DECIMAL(3,0), zbd3t DECIMAL(3,0), zbd1p DECIMAL(5,3), augbl STRING, augdt DATE, "
        "rebzg STRING, zlspr STRING, xtruerev BOOLEAN"),
    "fx_rates": (
        "mandt STRING, kurst STRING, fcurr STRING, tcurr STRING, gdatu STRING, "
        "ukurs DECIMAL(9,5), ffact DECIMAL(9,0), tfact DECIMAL(9,0)"),
    "fiscal_periods": (
        "mandt STRING, periv STRING, xkale STRING, xjabh STRING, anzbp INT, bdatj STRING, "
        "bumon STRING, butag STRING, poper STRING, reljr STRING"),
    "cost_sets": (
        "setclass STRING, subclass STRING, setname STRING, lineid INT, subsetname STRING, "
        "valsign STRING, valoption STRING, valfrom STRING, valto STRING, descript STRING"),
    "stock_moves": (
        "mandt STRING, mblnr STRING, mjahr STRING, zeile STRING, matnr STRING, mtart STRING, "
        "werks STRING, lgort STRING, charg STRING, bukrs STRING, bwart STRING, insmk STRING, "
        "sobkz STRING, shkzg STRING, meins STRING, waers STRING, budat_mkpf DATE, "
        "menge DECIMAL(13,3), dmbtr DECIMAL(13,2)"),
    "po_lines": (
        "ebeln STRING, ebelp STRING, bukrs STRING, lifnr STRING, matnr STRING, werks STRING, "
        "bedat DATE, eindt DATE, menge DECIMAL(13,3), meins STRING, netpr DECIMAL(11,2), "
        "peinh INT, waers STRING, untto DECIMAL(3,1), uebto DECIMAL(3,1), uebtk BOOLEAN, "
        "elikz BOOLEAN, loekz STRING, retpo STRING"),
    "po_receipts": (
        "ebeln STRING, ebelp STRING, zekkn STRING, vgabe STRING, gjahr STRING, belnr STRING, "
        "buzei STRING, bwart STRING, budat DATE, menge DECIMAL(13,3), dmbtr DECIMAL(13,2), "
        "shkzg STRING, waers STRING"),
    "web_events": (
        "event_date STRING, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING, "
        f"user_id STRING, event_params {EVENT_PARAMS}, geo_country STRING, "
        "device_category STRING, traffic_source STRING, collected_at TIMESTAMP"),
    "ad_insights": (
        "date_start DATE, account_id BIGINT, campaign_id BIGINT, adset_id BIGINT, ad_id BIGINT, "
        "campaign_name STRING, country STRING, publisher_platform STRING, "
        "account_currency STRING, impressions BIGINT, reach BIGINT, clicks BIGINT, "
        "spend DOUBLE, actions STRING, recordstamp TIMESTAMP"),
    "opportunities": (
        "opportunity_id STRING, account_id STRING, name STRING, stage_name STRING, "
        "amount DOUBLE, probability DOUBLE, close_date DATE, is_closed BOOLEAN, is_won BOOLEAN, "
        "forecast_category STRING, currency_iso_code STRING, lead_source STRING, "
        "owner_id STRING, created_date TIMESTAMP, last_activity_date DATE, "
        "system_modstamp TIMESTAMP, is_deleted BOOLEAN"),
    "contacts": (
        "id STRING, segment_name STRING, source_system_name STRING, name STRING, email STRING, "
        "phone_number STRING, postal_code STRING, is_processed BOOLEAN"),
    "sales_documents": (
        "mandt STRING, vbeln STRING, posnr STRING, vbtyp STRING, vgbel STRING, vgpos STRING, matnr STRING, "
        "werks STRING, lfimg DECIMAL(13,3), lfdat DATE, wadat_ist DATE, podat DATE, lifsk STRING, aubel STRING, "
        "aupos STRING, kunag STRING, fkdat DATE, fkimg DECIMAL(13,3), kzwi1 DECIMAL(15,2), netwr DECIMAL(15,2), "
        "mwsbp DECIMAL(13,2), waerk STRING, fksto BOOLEAN"),
    "materials": (
        "matnr STRING, mtart STRING, prodh STRING, meins STRING, mhdhb INT, "
        "prices ARRAY<STRUCT<werks: STRING, month_start: DATE, stprs: DECIMAL(11,2), verpr: DECIMAL(11,2), peinh: INT>>"),
    "coded_objects": (
        "object_type STRING, object_key STRING, parent STRING, stufe STRING, acct_from STRING, acct_to STRING, "
        "alpha3 STRING, region STRING, texts ARRAY<STRUCT<langu: STRING, descript: STRING>>"),
    "crm_records": (
        "record_id STRING, record_type STRING, owner_id STRING, lead_source STRING, country STRING, "
        "created_date TIMESTAMP, is_converted BOOLEAN, converted_date DATE, converted_opportunity_id STRING, "
        "priority STRING, status STRING, is_closed BOOLEAN, closed_date TIMESTAMP, who_id STRING, what_id STRING, "
        "subject STRING, activity_date DATE, end_date DATE"),
}


def schema(name: str) -> StructType:
    """The declared :class:`StructType` of raw table ``name``."""
    return StructType.fromDDL(DDL[name])
