-- Currency members looked up as map keys, user members as arrays over the watcher list.
SELECT _id,
       _tax_field['v'] AS _tax_field__value,
       _tax_field['unit'] AS _tax_field__unit,
       _tax_field['dv'] AS _tax_field__display_value,
       list_transform(_watchers, lambda w: w._id) AS _watchers___id,
       _watchers AS _watchers,
       list_transform(_watchers, lambda w: w."Name") AS _watchers__Name,
       list_transform(_watchers, lambda w: w.Kind) AS _watchers__Kind
FROM order_docs
