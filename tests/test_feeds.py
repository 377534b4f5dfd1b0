"""The ten partner feeds from hand-written landed rows to hand-written records.

All customers, sellers, documents and serial numbers here are made up for these tests.
"""

import pytest

from dealerlake import jobs
from dealerlake.sources.landing import LANDED_COLUMNS, landed_schema

TENANT, LOADED = "11111111-1_1010", "01-07-2025 06:00:00"

LANDED = {
    "kna1": [
        {"kunnr": "0000001001", "name1": " Agro Sur ", "name2": "Ltda", "stcd1": "76.543.210-1", "land1": "CL", "adrnr": "501", "loevm": "", "erdat": "20200315"},
        {"kunnr": "0000001002", "name1": "Campo Viejo", "stcd1": None, "loevm": "X", "adrnr": " ", "erdat": "2019-01-02"},
    ],
    "adrc": [{"addrnumber": "501", "date_from": "00010101", "nation": " ", "street": "Ruta 5", "city1": "Talca", "tel_number": "+56 (71) 222-333"}],
    "mara": [
        {"matnr": "000000000000007001", "mtart": "FERT", "matkl": "0005", "spart": "M1", "meins": "ST", "mfrnr": "", "ersda": "20210101"},
        {"matnr": "000000000000007002", "mtart": "ERSA", "matkl": "0100", "spart": "R1", "meins": "ST", "mfrnr": "0000100157", "ersda": "20210102"},
        {"matnr": "000000000000007003", "mtart": "HAWA", "matkl": "0100", "spart": "R1", "meins": "L", "mfrnr": "0000999999", "ersda": "00000000"},
    ],
    "makt": [
        {"matnr": "000000000000007001", "spras": "S", "maktx": "TRACTOR 100"}, {"matnr": "000000000000007001", "spras": "E", "maktx": "TRACTOR"},
        {"matnr": "000000000000007002", "spras": "S", "maktx": "FILTRO"}, {"matnr": "000000000000007003", "spras": "S", "maktx": "ACEITE"},
    ],
    "equi": [{"equnr": "000000000000000042", "sernr": "VIN00042", "matnr": "000000000000007001", "charge": "B42", "swerk": "C100", "erdat": "20240101"}],
    "vbak": [{"vbeln": "0000005001", "erdat": "20240301", "audat": "20240302", "kunnr": "0000001001", "waerk": "CLP", "aedat": "20240301"}],
    "vbap": [
        {"vbeln": "0000005001", "posnr": "000010", "matnr": "000000000000007001", "arktx": "TRACTOR 100", "kwmeng": "1.000", "vrkme": "ST", "netwr": "1000.00", "abgru": ""},
        {"vbeln": "0000005001", "posnr": "000020", "matnr": "000000000000007002", "arktx": "FILTRO", "kwmeng": "3.000", "vrkme": "ST", "netwr": "100.00", "abgru": "Z1"},
        {"vbeln": "0000005001", "posnr": "000030", "matnr": "000000000000007002", "arktx": "FILTRO", "kwmeng": "0.000", "vrkme": "ST", "netwr": "0.00", "abgru": None},
    ],
    "vbpa": [{"vbeln": v, "posnr": "000000", "parvw": "VE", "parnr": "00000077"} for v in ("0000005001", "0000009001")],
    # A machine, a cancelled invoice, a credit memo and parts.
    "vbrk": [
        {"vbeln": v, "fkdat": "20240310", "kunag": "0000001001", "waerk": "CLP", "vbtyp": kind, "rfbsk": "C", "fksto": gone, "erdat": "20240310", "aedat": "20240310"}
        for v, kind, gone in (("0000009001", "M", ""), ("0000009002", "M", "X"), ("0000009003", "O", ""), ("0000009004", "M", ""))
    ],
    "vbrp": [
        {"vbeln": v, "posnr": "000010", "matnr": m, "arktx": text, "fkimg": n, "vrkme": "ST", "netwr": value, "werks": "C100", "aubel": order, "aupos": "000010", "charg": batch}
        for v, m, text, n, value, order, batch in (
            ("0000009001", "000000000000007001", "TRACTOR 100", "1.000", "1000.00", "0000005001", "B42"),
            ("0000009002", "000000000000007002", "FILTRO", "1.000", "33.00", "", ""),
            ("0000009003", "000000000000007002", "FILTRO", "2.000", "25.01-", "", None),
            ("0000009004", "000000000000007002", "FILTRO", "3.000", "100.00", "", " "),
        )
    ],
    "ar_items": [
        {"bukrs": "CL01", "kunnr": "0000001001", "belnr": belnr, "gjahr": "2024", "buzei": "001", "budat": "20240310", "bldat": "20240309", "zfbdt": due, "dmbtr": "119.5", "augdt": paid, "augbl": by}
        for belnr, due, paid, by in (("1800000001", "20240409", "00000000", ""), ("1800000002", "20240409", "20240401", "1400000001"), ("1800000003", "20250701", None, None))
    ],
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name, columns in LANDED_COLUMNS.items():
        rows = [tuple(r.get(c) for c in columns) for r in LANDED.get(name, [])]
        spark.createDataFrame(rows, landed_schema(name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


# Feed: its columns in the order of the records, and the records.
EXPECTED = {
    "gold_customer": ("identification id createdAt updatedAt companyName clientIdentification phones email", [
        (TENANT, "1001", "15-03-2020 00:00:00", LOADED, "Agro Sur Ltda", "765432101", "5671222333", ""),
        (TENANT, "1002", "02-01-2019 00:00:00", LOADED, "Campo Viejo", "", "", ""),
    ]),
    "gold_property": ("identification id createdAt updatedAt clientId companyName identificationProperty", [
        (TENANT, "1001", "15-03-2020 00:00:00", LOADED, "1001", "Agro Sur Ltda", "11111111-1"),
        (TENANT, "1002", "02-01-2019 00:00:00", LOADED, "1002", "Campo Viejo", "11111111-1"),
    ]),
    "gold_item": ("identification id createdAt updatedAt sku description", [
        (TENANT, "7001", "01-01-2021 00:00:00", LOADED, "7001", "TRACTOR 100"),
        (TENANT, "7002", "02-01-2021 00:00:00", LOADED, "7002", "FILTRO"),
    ]),
    "gold_seller": ("identification id document companyName phones email createdAt updatedAt", [("77", "77", "", "", "", "", "", LOADED)]),
    "gold_order": ("identification id createdAt updatedAt issuedAt status clientId clientIdentification companyIdentification sellers", [
        (TENANT, "5001", "01-03-2024 00:00:00", LOADED, "02-03-2024 00:00:00", "1", "1001", "765432101", "11111111-1", "77"),
    ]),
    # Billed, rejected, and open with no quantity to divide by.
    "gold_order_item": ("id orderId status idItem itemDescription itemMeasureUnit quantity netUnitValue totalValue", [
        ("5001_10", "5001", "1", "7001", "TRACTOR 100", "ST", "1.00", "1000.00", "1000.00"),
        ("5001_20", "5001", "2", "7002", "FILTRO", "ST", "3.00", "33.33", "100.00"),
        ("5001_30", "5001", "0", "7002", "FILTRO", "ST", "0.00", "", "0.00"),
    ]),
    "gold_invoice": ("id clientId clientDocument number serie issuedAt type status statusId orderId", [
        ("9001", "1001", "765432101", "9001", "1", "10-03-2024 00:00:00", "1", "2", "2", "5001"),
        ("9002", "1001", "765432101", "9002", "1", "10-03-2024 00:00:00", "1", "0", "0", ""),
        ("9003", "1001", "765432101", "9003", "1", "10-03-2024 00:00:00", "0", "2", "2", ""),
        ("9004", "1001", "765432101", "9004", "1", "10-03-2024 00:00:00", "1", "2", "2", ""),
    ]),
    "gold_invoice_item": ("id type itemId itemQuantity itemUnitValue itemTotalValue sellerIdentification category status", [
        ("9001_10", "1", "7001", "1.00", "1000.00", "1000.00", "77", "MACHINERY", "2"),
        ("9002_10", "1", "7002", "1.00", "33.00", "33.00", "", "PARTS", "0"),
        ("9003_10", "0", "7002", "2.00", "-12.51", "-25.01", "", "PARTS", "2"),
        ("9004_10", "1", "7002", "3.00", "33.33", "100.00", "", "PARTS", "2"),
    ]),
    # Overdue, cleared, and due on the very day of the run.
    "gold_receivable": ("id clientId supplierName issuedAt originalDueAt netValue status paidAt createdAt", [
        ("1800000001_2024_001", "1001", "Agro Sur Ltda", "09-03-2024 00:00:00", "09-04-2024 00:00:00", "119.50", "Atrasado", "", "10-03-2024 00:00:00"),
        ("1800000002_2024_001", "1001", "Agro Sur Ltda", "09-03-2024 00:00:00", "09-04-2024 00:00:00", "119.50", "Liquidado", "01-04-2024 00:00:00", "10-03-2024 00:00:00"),
        ("1800000003_2024_001", "1001", "Agro Sur Ltda", "09-03-2024 00:00:00", "01-07-2025 00:00:00", "119.50", "Aberto", "", "10-03-2024 00:00:00"),
    ]),
    "gold_sales_census": ("dealerCode billingDocument customerName materialNumber quantity netValue plant chassi model vehicleState sellerCode invoiceType isMachinery", [
        ("DEALER_CL", "9001", "Agro Sur Ltda", "7001", "1.00", "1000.00", "C100", "VIN00042", "TRACTOR 100", "U", "77", "1", "true"),
        ("DEALER_CL", "9003", "Agro Sur Ltda", "7002", "2.00", "-25.01", "C100", "", "", "", "", "0", "false"),
        ("DEALER_CL", "9004", "Agro Sur Ltda", "7002", "3.00", "100.00", "C100", "", "", "", "", "1", "false"),
    ]),
}


@pytest.mark.parametrize("feed", EXPECTED)
def test_feed_records(spark, landed, feed):
    columns, records = EXPECTED[feed]
    found = getattr(jobs, feed)(spark, landed)
    assert sorted(tuple(r) for r in found.select(*columns.split()).collect()) == records
