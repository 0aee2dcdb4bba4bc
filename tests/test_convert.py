"""Conversion of made-up CCD and HL7 v2 documents, down to the clinical tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import convert, fhir
from carelake.sources.bundles import parse_bundles

CCD = """<ClinicalDocument xmlns="urn:hl7-org:v3"><id extension="d1"/><code code="34133-9" displayName="Summary"/>
<recordTarget><patientRole><id extension="p1"/><patient><name use="L"><given>Sam</given><family>Doe</family></name>
<birthTime value="19800401"/><raceCode displayName="Asian"/><ethnicGroupCode displayName="Not Hispanic"/></patient></patientRole></recordTarget>
<custodian><assignedCustodian><representedCustodianOrganization><name>North</name></representedCustodianOrganization></assignedCustodian></custodian>
<component><structuredBody><component><section>
<entry><encounter><id extension="e1"/><effectiveTime><low value="20210102"/></effectiveTime></encounter></entry>
<entry><organizer><component><observation><code code="O1" codeSystem="1.2" displayName="Glucose"/><interpretationCode code="H"/></observation></component>
<component><organizer><component><observation><code code="O2" displayName="Sodium"/></observation></component></organizer></component></organizer></entry>
<entry><act><entryRelationship><observation><value code="I10" codeSystem="9.9" displayName="Hypertension"><translation code="38341003" codeSystem="8.8" displayName="High blood pressure"/></value>
</observation></entryRelationship></act></entry>
</section><section><entry><substanceAdministration><consumable><manufacturedProduct><manufacturedMaterial><code code="M1" displayName="Drug"/></manufacturedMaterial></manufacturedProduct></consumable>
</substanceAdministration></entry></section></component></structuredBody></component></ClinicalDocument>"""

HL7 = "\r".join([
    "MSH|^~\\&|North|H|X|Y|20210301||ADT^A01|1|P|2.5", "PID|1||p2^^^A~p3^^^B||DOE^JANE~ROE^J||19700101|F",
    "PV1|1|I" + "|" * 17 + "v1", "DG1|1||I10^Hypertension^ICD10^38341003^High blood pressure^SCT", "OBX|1|NM|O1^Glucose^LN||5|||H|||F|||20210301"])


def _tables(spark, convert_documents, text):
    documents = spark.createDataFrame([("m1", "in/a.xml", text.encode())], "message_id string, key string, content binary")
    bundles = convert_documents(documents)
    assert [r.status for r in bundles.collect()] == ["CONVERTED"]
    return fhir.clinical_tables(parse_bundles(bundles.select("message_id", "file_name", F.current_timestamp().alias("written_at"), "bundle")))


def _rows(table, *columns):
    return sorted(map(tuple, table.select(*columns).collect()), key=str)


def test_nested_statements_of_a_ccd_reach_the_tables(spark):
    tables = _tables(spark, convert.ccd_to_fhir, CCD)
    assert _rows(tables["person"], "person_id", "birthdate", "lastname", "firstname", "raceVal", "ethVal") == [("p1", "1980-04-01", "Doe", "Sam", "Asian", "Not Hispanic")]
    assert _rows(tables["encounters"], "encounter_id", "start") == [("e1", "2021-01-02")]
    assert _rows(tables["conditions"], "dxcode", "dxdescription", "dxsystem") == [
        ("38341003", "High blood pressure", "urn:oid:8.8"), ("I10", "Hypertension", "urn:oid:9.9")]
    assert _rows(tables["observations"], "code", "test_name", "testInterp") == [("O1", "Glucose", "H"), ("O2", "Sodium", "")]
    assert _rows(tables["medications"], "code", "drug_name") == [("M1", "Drug")]


def test_repetitions_and_alternate_codes_of_hl7(spark):
    tables = _tables(spark, convert.hl7_to_fhir, HL7)
    assert _rows(tables["person"], "person_id", "lastname", "firstname") == [("p2", "DOE", "JANE")]
    assert _rows(tables["conditions"], "dxcode", "dxsystem") == [("38341003", "SCT"), ("I10", "ICD10")]
    assert _rows(tables["observations"], "code", "testInterp", "status") == [("O1", "H", "final")]
