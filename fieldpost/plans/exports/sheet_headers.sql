['AFFILIATE', 'TBM Division', 'TBM HQ', 'TBM Name', 'Requested_Date', 'Month', 'Request_ID', 'Doctor_Code',
 'SAP_Customer_Code', 'Doctor_Name', 'Item_Code', 'SKU_Name', 'Requested_Quantity', 'Request_Status', 'Dispatch Date',
 'Delivery Date', 'Rto Reason', 'Docket Number', 'Transporter Name']
