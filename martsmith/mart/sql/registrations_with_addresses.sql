-- Needs a relation named "registrations".
SELECT r.*, a.address.street AS street, a.address.city AS city, a.address.state AS state
FROM {{typed_registration_rows}} r JOIN address_docs a ON a.consumer_id = r.cnsm_id
