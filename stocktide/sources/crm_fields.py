"""Mapping of CRM field names to canonical column names, by table. Source tables may use either set of names."""

from collections.abc import Mapping

CRM_FIELDS: Mapping[str, Mapping[str, str]] = {
    "products": {
        "Id": "product_id",
        "ProductCode": "product_code",
        "Product_Family__c": "product_family",
        "Description": "description",
        "Current_Vintage__c": "current_vintage",
        "Country__c": "country",
        "Size__c": "size",
        "Bt_Cs__c": "bottles_per_case",
        "Cases_On_Hand__c": "total_on_hand",
        "Total_Committed_Cases__c": "total_committed",
        "Total_Inv_Value__c": "total_inv_value",
        "Cases__c": "next_drop_cases",
        "Next_Drop_Date__c": "next_drop_date",
        "IsActive": "is_active",
        "Item_Cost_SBC__c": "nj_item_cost",
        "SBC_Cases_OH__c": "nj_on_hand",
        "NY_NJ_Committed_Cases__c": "nj_committed",
        "NY_NJ_Available_Cases__c": "nj_available",
        "SBC_Inv_Value__c": "nj_inv_value",
        "SBC_Cases_on_Order__c": "nj_on_order",
        "Item_Cost_CA__c": "ca_item_cost",
        "CA_Cases_OH__c": "ca_on_hand",
        "CA_Committed_Cases__c": "ca_committed",
        "CA_Available_Cases__c": "ca_available",
        "CA_Inv_Value__c": "ca_inv_value",
        "CAW1_Cases_on_Order__c": "ca_on_order",
        "Item_Cost_ILL__c": "il_item_cost",
        "ILL_Cases_OH__c": "il_on_hand",
        "ILL_Committed_Cases__c": "il_committed",
        "ILL_Available_Cases__c": "il_available",
        "ILL_Inv_Value__c": "il_inv_value",
        "Item_Cost_VA__c": "va_item_cost",
        "VA_Cases_OH__c": "va_on_hand",
        "VA_Committed_Cases__c": "va_committed",
        "VA_Available_Cases__c": "va_available",
        "VA_Inv_Value__c": "va_inv_value",
    },
    "invoice_lines": {
        "Id": "line_id",
        "Item_No__c": "product_id",
        "Item_Name__c": "item_name",
        "Warehouse__c": "warehouse",
        "Delivery_Date_from_Invoice__c": "delivery_date",
        "Cases_Sold__c": "cases_sold",
    },
    "ar_invoices": {
        "Id": "invoice_id",
        "Account__c": "account",
        "DBA__c": "dba",
        "Invoice_Status__c": "status",
        "Document_Type__c": "doc_type",
        "External_ID__c": "external_id",
        "Due_Date__c": "due_date",
        "Balance__c": "balance",
    },
    "ap_invoices": {
        "Id": "bill_id",
        "Account__c": "account",
        "DocType__c": "doc_type",
        "Order_Status__c": "status",
        "Doc_Currency__c": "currency",
        "Total__c": "total",
        "Amount_Paid__c": "amount_paid",
        "Doc_Rate__c": "doc_rate",
        "Due_Date__c": "due_date",
    },
    "po_lines": {
        "Id": "po_line_id",
        "PO_Number__c": "po_number",
        "Account__c": "account",
        "Family__c": "product_family",
        "Terms__c": "terms",
        "PO_Status__c": "status",
        "Whs_Code__c": "warehouse",
        "Active_Product__c": "active_product",
        "Currency__c": "currency",
        "Total_Price__c": "total",
        "Amount_Paid__c": "amount_paid",
        "Current_Rate__c": "doc_rate",
        "Payment_Date__c": "due_date",
    },
}
