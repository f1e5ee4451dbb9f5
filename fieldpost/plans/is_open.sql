status IN ('Request Raised', 'Action pending / In Process', 'On hold', 'Out of stock', 'Dispatched & In Transit')
