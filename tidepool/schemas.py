"""Explicit schemas for every log table and record model.

Sources always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

# Record models carried in JSON values and typed rows.
TRANSACTION = (
    "firstName string, lastName string, customerId string, "
    "creditCardNumber string, itemPurchased string, department string, "
    "quantity int, price double, purchaseDate timestamp, zipCode string")
TRANSACTION_FIELDS = [
    "firstName", "lastName", "customerId", "creditCardNumber", "itemPurchased",
    "department", "quantity", "price", "purchaseDate", "zipCode"]
EMPLOYEE = ("empNo string, name string, department string, age int, "
            "salary double, title string")
EMPLOYEE_FIELDS = ["empNo", "name", "department", "age", "salary", "title"]
SHOT = "playerName string, score int"
SALES = ("userName string, department string, salesAmount double, "
         "totalSalesAmount double")
NET_TRAFFIC = "url string, remoteAddr string"

# Decoded topic logs: every row carries its log position and record time.
TABLES = {
    "purchase_log": "log_offset bigint, log_partition int, log_time timestamp, "
                    + TRANSACTION,
    "sales_feed": "log_offset bigint, log_time timestamp, " + SALES,
    "employee_changes": "log_offset bigint, log_time timestamp, empNo string, "
                        "employee struct<empNo:string, name:string, "
                        "department:string, age:int, salary:double, "
                        "title:string>",
    "shot_log": "log_offset bigint, log_time timestamp, playerName string, "
                "shot struct<playerName:string, score:int>",
    "page_views": "log_offset bigint, log_partition int, log_time timestamp, "
                  + NET_TRAFFIC,
    "text_lines": "log_offset bigint, log_partition int, log_time timestamp, "
                  "line_key string, line string",
    "name_updates": "log_offset bigint, log_time timestamp, userKey string, "
                    "value string",
    "address_updates": "log_offset bigint, log_time timestamp, userKey string, "
                       "value string",
    "raw_records": "topic string, partition int, offset bigint, "
                   "timestamp timestamp, key binary, value binary",
    "survey_submissions": "submission_id bigint, submitted_at timestamp, "
                          "template_id string, payload string",
    "survey_questions": "template_id string, questionId string, question string, "
                        "option_value string, option_label string, "
                        "option_order int",
    "survey_templates": "templateId string, templatePath string, "
                        "isValid boolean, position int",
}

# Columns that identify a record; rows equal in them are redelivered copies.
RECORD_ID = {name: ["log_offset"] for name in TABLES}
RECORD_ID["raw_records"] = ["topic", "partition", "offset"]
RECORD_ID["survey_submissions"] = ["submission_id"]
