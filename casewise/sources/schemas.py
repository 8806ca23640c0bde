"""Declared schemas of the case-workflow tables.

Reads use these schemas instead of inferring them, so a drifting extract fails
loudly rather than changing a report's types. Money is ``decimal(18,2)``;
times are timestamps without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
AMT = T.DecimalType(18, 2)
INT = T.IntegerType()
LONG = T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "locations": _schema(("loc_id", S), ("loc_name", S), ("loc_parnt_id", S), ("old_loc_parnt_id", S),
                         ("loc_hdr_id", S), ("lgd_code", S)),
    "hospitals": _schema(("hosp_id", S), ("hosp_name", S), ("hosp_type", S), ("govt_hosp_type", S),
                         ("dist_id", S), ("isactive_ap", S), ("hosp_empnl_date", TS), ("bed_strength", INT)),
    "staff_users": _schema(("user_id", S), ("new_emp_code", S), ("first_name", S), ("last_name", S),
                           ("gender", S), ("user_role", S), ("active_yn", S)),
    "staff_assignments": _schema(("user_id", S), ("hosp_id", S), ("eff_start_dt", TS), ("eff_end_dt", TS)),
    "procedures": _schema(("surgery_sk", LONG), ("surgery_id", S), ("surgery_desc", S), ("dis_main_code", S),
                          ("is_perdm", S), ("surgery_amt", AMT), ("postops_amt", AMT), ("rest_days", INT),
                          ("cr_dt", TS)),
    "status_groups": _schema(("status_id", S), ("group_id", S)),
    "patients": _schema(("patient_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("age", INT),
                        ("ration_card_no", S), ("uhidvalue", S), ("district_code", S), ("mandal_code", S),
                        ("village_code", S), ("patient_ipop", S), ("reg_hosp_id", S), ("reg_hosp_date", TS),
                        ("crt_usr", S)),
    "cases": _schema(("case_id", S), ("case_sk", LONG), ("case_no", S), ("case_hosp_code", S),
                     ("case_patient_no", S), ("case_status", S), ("cs_dis_main_code", S), ("patient_scheme", S),
                     ("crt_usr", S), ("case_regn_date", TS), ("cs_preauth_dt", TS), ("cs_dt_pre_auth", TS),
                     ("cs_apprv_rej_dt", TS), ("cs_surg_dt", TS), ("cs_dis_dt", TS), ("clm_sub_dt", TS),
                     ("payment_sent_date", TS), ("actual_clm_sub_dt", TS), ("lst_upd_dt", TS),
                     ("tot_pckg_amt", AMT), ("pck_appv_amt", AMT), ("cs_clm_bill_amt", AMT), ("cs_cl_amount", AMT),
                     ("case_trust_aprv_amt", AMT), ("case_ceo_aprv_amt", AMT)),
    "case_lines": _schema(("case_id", S), ("case_fk", LONG), ("surgery_code", S), ("dis_main_code", S),
                          ("icd_amt", AMT), ("activeyn", S), ("crt_dt", TS)),
    "case_audit": _schema(("case_id", S), ("case_fk", LONG), ("act_id", S), ("act_by", S), ("act_order", INT),
                          ("crt_dt", TS), ("apprv_amt", AMT), ("surgery_id", S), ("remarks", S), ("load_dt", TS)),
    "followups": _schema(("case_followup_id", S), ("case_id", S), ("followup_status", S), ("claim_paid", AMT),
                         ("actual_package", AMT), ("crt_dt", TS), ("lst_upd_dt", TS)),
    "card_registry": _schema(("householdcardno", S), ("uhid_value", S), ("district_name", S), ("list_name", S)),
    # Tables of the wider warehouse that some reports read when present.
    "code_names": _schema(("cmb_dtl_id", S), ("cmb_dtl_name", S)),
    "empanelment_applications": _schema(("hospinfo_id", S), ("hosp_id", S), ("hosp_name", S), ("hosp_bed_strength", INT),
                                        ("mandal", S), ("status", S), ("enhanced_status", S), ("upd_dt", TS)),
    "chronic_cases": _schema(("chronic_id", S), ("chronic_no", S), ("hosp_code", S), ("chronic_status", S),
                             ("chronic_regn_date", TS), ("pck_appv_amt", AMT), ("tot_pckg_amt", AMT),
                             ("claim_amount", AMT), ("consultation_amt", AMT), ("clm_sub_dt", TS), ("lst_upd_dt", TS),
                             ("card_no", S), ("employee_no", S), ("name", S), ("card_type", S), ("relation", S),
                             ("age", INT), ("gender", S), ("district_code", S), ("post_dist", S)),
    "grievances": _schema(("gr_seq_id", S), ("case_id", S), ("hosp_id", S), ("gr_source", S), ("type_of_gr", S),
                          ("gr_nature", S), ("gr_status", S), ("call_type", S), ("gr_on_role", S), ("gr_on_usr", S),
                          ("crt_usr", S), ("lst_upd_usr", S), ("crt_dt", TS), ("amount_of_moneycollected", AMT)),
    "grievance_master": _schema(("gr_seq_id", S), ("gr_desc", S)),
    "case_flags": _schema(("flg_id", S), ("case_id", S), ("case_status", S), ("flg_type", S), ("flg_status", S),
                          ("crt_usr", S), ("lst_upd_usr", S), ("active_yn", S), ("crt_dt", TS), ("lst_upd_dt", TS)),
    "case_flag_audit": _schema(("case_id", S), ("amount", AMT), ("crt_dt", TS)),
}

# Questions of the hospital daily feedback form, each answered with a value id.
FEEDBACK_QUESTIONS = [
    "out_pat_cons_cashless_mode", "out_pat_invest_cashless_mode", "cash_less_trmt_for_benf", "ward_clean_freq",
    "seperate_toilet_male_female", "toilet_clean_freq", "bed_linen_change_freq", "biomed_waste_mgmnt",
    "clean_drinking_water_available", "breakfast_time", "lunch_time", "dinner_time", "breakfast_quantity_quality",
    "lunch_quantity_quality", "dinner_quantity_quality", "helpdesk_avialability", "computer_facility",
    "telephone_facility", "daily_visit_splst_dctrs", "duty_dctrs_wrkng_day", "timely_surg_without_delay",
    "disch_couns_foll_up_adv_by_doc", "no_of_nursing_working_on_day", "nurse_time_med_disp_pat",
    "nurse_time_disch_pat", "quality_of_med_disp_pat", "disch_med_disp_at_10_days", "transport_allow_paid_pat",
    "asara_letter_ack_given_pat",
]

SCHEMAS.update({
    "hospital_feedback_forms": _schema(("hosp_feedback_id", S), ("hosp_id", S), ("crt_usr", S), ("crt_dt", TS),
                                       *[(q, S) for q in FEEDBACK_QUESTIONS]),
    "feedback_values": _schema(("range_id", S), ("range_value", S)),
    "bedside_visits": _schema(("case_id", S), ("case_status", S), ("patient_name", S), ("capture_date", TS),
                              ("treatment_provided", S), ("food_provided", S), ("facilities", S),
                              ("money_before_adm", S), ("money_at_adm", S), ("money_after_adm", S), ("crt_dt", TS),
                              ("crt_usr", S)),
    "discharge_feedback": _schema(("case_id", S), ("free_services", S), ("hospital_service_satisfaction", S),
                                  ("mithra_service_satisfaction", S), ("total_amt_coll", AMT), ("doctor_services", S),
                                  ("nurse_services", S), ("crt_usr", S), ("crt_dt", TS)),
    "discharges": _schema(("case_id", S), ("patient_id", S), ("patient_name", S), ("hosp_id", S), ("hosp_name", S),
                          ("patient_district", S), ("sachivalayam_code", S), ("sachivalayam_name", S),
                          ("cs_dis_dt", TS), ("anm_push_date", TS)),
    "patient_transfers": _schema(("case_id", S), ("district_id", S), ("mandal_id", S), ("sachivalayam_id", S)),
    "enrolments": _schema(("emp_code", S), ("enroll_prnt_id", S), ("emp_type", S), ("prt_dept", S),
                          ("dept_designation", S), ("dept_hod", S), ("post_dist", S), ("emp_hdist", S),
                          ("emp_odist", S), ("crt_dt", TS)),
    "enrolment_family": _schema(("enroll_id", S), ("enroll_prnt_id", S), ("aadhar_id", S), ("ehf_card_no", S),
                                ("enroll_name", S), ("enroll_gender", S), ("enroll_status", S), ("enroll_sno", INT),
                                ("enroll_relation", S), ("crt_dt", TS), ("lst_upd_dt", TS)),
    "journalist_enrolments": _schema(("journal_code", S), ("journal_enroll_prnt_id", S), ("designation", S),
                                     ("home_district", S), ("ofc_district", S), ("enrolled_date", TS)),
    "journalist_family": _schema(("journal_enroll_id", S), ("journal_enroll_prnt_id", S), ("aadhar_id", S),
                                 ("journal_card_no", S), ("name", S), ("gender", S), ("enroll_status", S),
                                 ("journal_enroll_sno", INT), ("relation", S), ("crt_dt", TS), ("lst_upd_dt", TS)),
    "identity_registry": _schema(("aadhar_no", S), ("uhid", S), ("list_name", S)),
    "online_reimbursements": _schema(("patient_seq", S), ("claim_seq", S), ("user_type", S), ("patient_name", S),
                                     ("emp_designation", S), ("patient_gender", S), ("dept_name", S),
                                     ("patient_type", S), ("hospital_other_name", S), ("other_hosp_name", S),
                                     ("hosp_type", S), ("procedure_name", S), ("treatment_type", S),
                                     ("admitted_dt", TS), ("discharge_date", TS), ("total_claimed_amount", AMT),
                                     ("claim_status", S), ("total_netadm_amnt", AMT), ("lst_upd_dt", TS)),
    "offline_reimbursements": _schema(("patient_seq", S), ("claim_seq", S), ("patient_type", S),
                                      ("other_hosp_name", S), ("hosp_name", S), ("hosp_type", S),
                                      ("procedure_name", S), ("treatment_type", S), ("admitted_dt", TS),
                                      ("discharge_date", TS), ("total_claimed_amount", AMT),
                                      ("ctd_net_admissble_amount", AMT), ("lst_upd_dt", TS)),
    "workflow_details": _schema(("sno", S), ("transaction_id", S), ("case_speciality", S), ("submitted_dt", TS)),
    "reimbursement_audit": _schema(("claim_seq", S), ("current_group_id", S), ("next_group_id", S),
                                   ("case_status", S), ("crt_usr", S), ("crt_dt", TS), ("rec_status", S)),
    "inward_register": _schema(("inward_id", S), ("crt_usr", S), ("crt_dt", TS), ("claim_status", S)),
    "scheme_users": _schema(("user_id", S), ("first_name", S), ("middle_name", S), ("last_name", S), ("dsgn_id", S)),
    "specialities": _schema(("dis_main_id", S), ("dis_main_name", S)),
    "hospital_specialities": _schema(("hosp_id", S), ("speciality_id", S), ("renewal", INT), ("is_active_flg", S),
                                     ("crt_dt", TS)),
    "accreditations": _schema(("hosp_id", S), ("nabh_no", S), ("request_number", S), ("valid_from", TS),
                              ("valid_to", TS), ("active_yn", S)),
    "duty_doctors": _schema(("hosp_id", S), ("req_no", S), ("dctr_name", S), ("reg_num", S), ("university", S),
                            ("experience", S), ("contactno", S), ("is_activeyn", S), ("apprv_status", S),
                            ("crt_dt", TS), ("lst_upd_dt", TS)),
    "paramedics": _schema(("hosp_id", S), ("req_no", S), ("prmdc_id", S), ("prmdc_name", S), ("reg_num", S),
                          ("university", S), ("experience", S), ("contactno", S), ("is_activeyn", S),
                          ("apprv_status", S), ("crt_dt", TS), ("lst_upd_dt", TS)),
    "specialists": _schema(("hosp_id", S), ("req_no", S), ("splst_name", S), ("reg_num", S), ("is_consultant", S),
                           ("is_activeyn", S), ("apprv_status", S), ("crt_dt", TS), ("lst_upd_dt", TS)),
    "doctor_specialities": _schema(("reg_num", S), ("spclty_code", S), ("hosp_id", S), ("is_activeyn", S)),
    "followup_audit": _schema(("case_followup_id", S), ("act_id", S), ("act_by", S), ("act_order", INT),
                              ("crt_dt", TS)),
})

# Columns each table promises to fill, and the column that identifies a row.
REQUIRED: dict[str, list[str]] = {
    "locations": ["loc_id", "loc_name", "loc_hdr_id"],
    "hospitals": ["hosp_id", "hosp_name", "dist_id"],
    "staff_users": ["user_id", "new_emp_code", "first_name", "last_name", "user_role", "active_yn"],
    "staff_assignments": ["user_id", "hosp_id", "eff_start_dt"],
    "procedures": ["surgery_sk", "surgery_id", "surgery_desc", "dis_main_code", "surgery_amt", "cr_dt"],
    "status_groups": ["status_id", "group_id"],
    "patients": ["patient_id", "first_name", "reg_hosp_id", "reg_hosp_date", "crt_usr"],
    "cases": ["case_id", "case_sk", "case_no", "case_hosp_code", "case_patient_no", "case_regn_date", "crt_usr",
              "lst_upd_dt"],
    "case_lines": ["case_id", "case_fk", "surgery_code", "dis_main_code", "crt_dt"],
    "case_audit": ["case_id", "case_fk", "act_id", "act_order", "crt_dt", "load_dt"],
    "followups": ["case_followup_id", "case_id", "actual_package", "crt_dt", "lst_upd_dt"],
    "card_registry": ["householdcardno", "list_name"],
}

PRIMARY_KEYS: dict[str, str] = {
    "locations": "loc_id",
    "hospitals": "hosp_id",
    "staff_users": "user_id",
    "procedures": "surgery_sk",
    "patients": "patient_id",
    "cases": "case_id",
    "followups": "case_followup_id",
}
