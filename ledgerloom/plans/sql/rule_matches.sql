SELECT line_id, fits_payment, fits_accrued, fits_bill, fits_adjustments FROM typed
